"""How far the columns of a new extract have moved from the earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ledger import sum_of
from .ranking import grouped_running_totals

BINS = 10
#: Shares below this count as this much, so that an empty bin has a logarithm.
LEAST_SHARE = 0.0001


def numeric_columns(schema: T.StructType) -> list[str]:
    """Names of the whole-number and double columns."""
    return [f.name for f in schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType))]


def snapshot_drift(earlier: DataFrame, later: DataFrame, columns: list[str], bins: int = BINS) -> DataFrame:
    """Population stability index of each of ``columns`` between two extracts
    with one row per customer; 0 means that nothing moved.

    Values fall into ``bins`` bins by their rank among the earlier values, ties
    at the middle of their ranks; missing values and NaN have a bin of their
    own. Whole numbers are compared as doubles, exactly up to 2^53. Both
    extracts are reduced to counts per column and distinct value before
    anything is ranked. A column without rows on a side has no share in any bin.
    """
    def values(df: DataFrame, side: str) -> DataFrame:
        doubles = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
        return doubles.unpivot([], columns, "column_name", "value").select(
            "column_name", F.when(~F.isnan("value"), F.col("value")).alias("value"),
            *[F.lit(int(side == name)).cast("long").alias(name) for name in ("before", "after")])

    no_rows = earlier.sparkSession.range(1).select(*[F.lit(None).cast("double").alias(c) for c in columns])
    counts = (values(earlier, "before").unionByName(values(later, "after")).unionByName(values(no_rows, "neither"))
              .groupBy("column_name", "value").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
              .withColumn("ranked", F.when(F.col("value").isNotNull(), F.col("before")).otherwise(F.lit(0))))
    ran = grouped_running_totals(counts, ["column_name"], "value", ["ranked"])
    twice = "2 * cum_ranked - ranked"  # smaller values twice, equal ones once
    ranked_bin = F.expr(f"CASE WHEN value IS NULL THEN 0 WHEN total_ranked = 0 THEN 1 "
                        f"ELSE greatest(1, ({bins} * ({twice}) + 2 * total_ranked - 1) div (2 * total_ranked)) END")
    table = ran.withColumn("bin", ranked_bin).groupBy("column_name").agg(
        *[F.sum(F.when(F.col("bin") == b, F.col(side)).otherwise(F.lit(0))).alias(f"{side}_{b}")
          for side in ("before", "after") for b in range(bins + 1)])

    def share(side: str, b: int):
        whole = sum_of([F.col(f"{side}_{i}") for i in range(bins + 1)])
        return F.greatest(F.coalesce(F.try_divide(F.col(f"{side}_{b}"), whole), F.lit(0.0)), F.lit(LEAST_SHARE))

    shares = table.select("column_name", F.col("before_0").alias("nulls_before"), F.col("after_0").alias("nulls_after"),
                          F.array(*[F.struct(share("before", b).alias("p"), share("after", b).alias("q")) for b in range(bins + 1)]).alias("bins"))
    moved = F.aggregate("bins", F.lit(0.0), lambda total, b: total + (b["q"] - b["p"]) * F.log(b["q"] / b["p"]))
    return shares.select("column_name", moved.alias("drift"), "nulls_before", "nulls_after")
