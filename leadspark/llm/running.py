"""Running totals within groups that may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, groups: Sequence[str], bucket: str, order: Sequence[str], value: str,
                  name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the earlier rows of the group.

    ``bucket`` is a column that rises with ``order`` and cuts every group into
    parts that a task can sort. Only the parts' totals, one row each, are
    summed over a whole group.
    """
    earlier = Window.partitionBy(*groups, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(*groups, bucket).agg(F.sum(value).alias("_part"))
             .select(*groups, bucket, F.coalesce(F.sum("_part").over(before), F.lit(0)).alias("_before")))
    inside = rows.withColumn("_inside", F.coalesce(F.sum(value).over(earlier), F.lit(0)))
    return (inside.join(parts, [*groups, bucket])
            .withColumn(name, F.col("_before") + F.col("_inside")).drop("_before", "_inside"))
