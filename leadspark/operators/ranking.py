"""Global ranks and running totals over a whole population, without a
single-task window.

A window with no ``partitionBy`` moves every row to one task. Instead the
rows are first reduced to one row per distinct value (a partial/final
aggregate, so a value shared by a third of all rows is one row after the
map-side combine). The distinct values are cut into ordered buckets at
approximate quantiles; a running sum within each bucket plus a broadcast
offset per bucket (at most ``max_buckets`` rows) gives the exact global
running total. The per-value result joins back to the rows by value.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import written

# Distinct values handled by one window task, and the bucket count limit.
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 4096
# Largest per-value table joined back by broadcast, in distinct values.
BROADCAST_MAX_VALUES = 2_000_000


def _bucket_column(stats: DataFrame, value: str, n_values: int,
                   rows_per_bucket: int) -> tuple[DataFrame, int]:
    """Add ``_bucket``: ordered buckets of about ``rows_per_bucket`` values."""
    buckets = min(MAX_BUCKETS, max(1, math.ceil(n_values / rows_per_bucket)))
    if buckets == 1:
        return stats.withColumn("_bucket", F.lit(0.0)), 1
    probs = [i / buckets for i in range(1, buckets)]
    cuts = stats.approxQuantile(value, probs, 1.0 / (4 * buckets))
    splits = [-math.inf] + sorted(set(float(c) for c in cuts)) + [math.inf]
    tmp = stats.withColumn("_vd", F.col(value).cast("double"))
    out = Bucketizer(splits=splits, inputCol="_vd", outputCol="_bucket").transform(tmp)
    return out.drop("_vd"), len(splits) - 1


def running_totals(stats: DataFrame, value: str, sums: list[str],
                   descending: bool = False,
                   rows_per_bucket: int | None = None) -> tuple[DataFrame, int]:
    """Exact inclusive running sums over rows ordered by ``value``.

    ``stats`` must hold one row per distinct non-null ``value``. Adds
    ``cum_<c>`` and ``total_<c>`` for every column ``c`` in ``sums``, plus
    ``_pos``, the 1-based position in that order, and returns the number of
    distinct values with it. Runs one small count job (and one quantile job
    when the values do not fit one bucket); persist ``stats`` beforehand.
    """
    stats = stats.withColumn("_one", F.lit(1).cast("long"))
    cols = list(sums) + ["_one"]
    n_values = stats.count()
    bucketed, _ = _bucket_column(stats, value, n_values, rows_per_bucket or ROWS_PER_BUCKET)
    order = F.col(value).desc() if descending else F.col(value).asc()
    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    within = (Window.partitionBy("_bucket").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ran = bucketed.select("*", *[F.sum(c).over(within).alias(f"_run_{c}") for c in cols])
    # One row per bucket: at most MAX_BUCKETS rows, so one task suffices.
    per_bucket = bucketed.groupBy("_bucket").agg(*[F.sum(c).alias(f"_btot_{c}") for c in cols])
    before = Window.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = per_bucket.select(
        "_bucket",
        *[F.coalesce(F.sum(f"_btot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in cols],
        *[F.sum(f"_btot_{c}").over(everything).alias(f"total_{c}") for c in cols])
    joined = ran.join(F.broadcast(offsets), "_bucket")
    out = joined.select(
        *[c for c in stats.columns if c != "_one"],
        *[(F.col(f"_off_{c}") + F.col(f"_run_{c}")).alias(f"cum_{c}") for c in sums],
        *[F.col(f"total_{c}") for c in sums],
        (F.col("_off__one") + F.col("_run__one")).alias("_pos"),
        F.col("total__one").alias("_n_values"))
    return out, n_values


def grouped_running_totals(stats: DataFrame, group: list[str], value: str, sums: list[str]) -> DataFrame:
    """Exact inclusive running sums within each group, in ascending order of
    ``value`` with null first: ``cum_<c>`` and ``total_<c>`` for every column
    ``c`` in ``sums``. Group columns must not be null.

    ``stats`` must hold one row per group and distinct value. They are sorted
    across tasks, so a group with very many values is spread over many tasks,
    and a window reads what one of them holds. Each task's starting point
    comes from the totals per group and task.
    """
    pieces = written(stats.orderBy(*group, value).withColumn("_task", F.spark_partition_id()))
    per_task = pieces.groupBy(*group, "_task").agg(*[F.sum(c).alias(f"_sum_{c}") for c in sums])
    earlier = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select(*group, "_task",
                             *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_start_{c}") for c in sums],
                             *[F.sum(f"_sum_{c}").over(Window.partitionBy(*group)).alias(f"total_{c}") for c in sums])
    within = Window.partitionBy(*group, "_task").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ran = pieces.select("*", *[F.sum(c).over(within).alias(f"_run_{c}") for c in sums])
    return ran.join(starts, [*group, "_task"]).select(
        *stats.columns, *[(F.col(f"_start_{c}") + F.col(f"_run_{c}")).alias(f"cum_{c}") for c in sums],
        *[f"total_{c}" for c in sums])


def value_counts(df: DataFrame, value: str | Column, label: str | None = None) -> DataFrame:
    """One row per distinct non-null value: ``cnt`` rows and, with ``label``,
    ``pos`` rows whose label is 1. Partial aggregation runs map-side."""
    v = F.col(value) if isinstance(value, str) else value
    aggs = [F.count(F.lit(1)).alias("cnt")]
    if label is not None:
        aggs.append(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"))
    return df.select(v.alias("_value"), *([F.col(label)] if label else [])) \
        .where(F.col("_value").isNotNull()).groupBy("_value").agg(*aggs)


def average_ranks(df: DataFrame, value: str) -> tuple[DataFrame, int]:
    """Per distinct value: ``avg_rank`` (ascending, ties averaged) and the
    population size ``n``; also returns the number of distinct values.

    ``avg_rank = 1 + (rows with a smaller value) + (ties - 1) / 2``.
    """
    counts = written(value_counts(df, value))
    ran, n_values = running_totals(counts, "_value", ["cnt"])
    ranks = ran.select(
        F.col("_value"),
        (F.col("cum_cnt") - (F.col("cnt") - F.lit(1)) / F.lit(2.0)).alias("avg_rank"),
        F.col("total_cnt").alias("n"))
    return ranks, n_values


def with_average_rank(df: DataFrame, value: str, among: DataFrame | None = None) -> DataFrame:
    """Add ``avg_rank`` and the population size ``n`` to every row. ``among``
    holds the values to rank among, if the rows of ``df`` are costly to read
    twice; every value of ``df`` must be there.

    The per-value table is broadcast when its row count (known from the
    counting job) is at most ``BROADCAST_MAX_VALUES``; otherwise it is a
    shuffle join, which adaptive execution splits when one value is hot.
    Rows with a null value get null rank.
    """
    ranks, n_values = average_ranks(df if among is None else among, value)
    side = F.broadcast(ranks) if n_values <= BROADCAST_MAX_VALUES else ranks
    joined = df.join(side, df[value] == side["_value"], "left").drop("_value")
    unranked = F.col(value).isNotNull() & F.col("avg_rank").isNull()
    return joined.withColumn("avg_rank", F.when(unranked, F.raise_error("a value has no rank").cast("double"))
                             .otherwise(F.col("avg_rank")))


def percentile_col(avg_rank: str = "avg_rank", n: str = "n") -> Column:
    """``100 * avg_rank / n``, in (0, 100]."""
    return F.lit(100.0) * F.col(avg_rank) / F.col(n).cast("double")


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add 1-based positions in ``order`` to every row, without a
    single-task window.

    The rows are range-sorted across tasks and checkpointed to the shared
    checkpoint folder, which fixes each row's task and offset within it.
    Task row counts (one row per task) give each task's starting position.
    """
    sorted_df = written(df.orderBy(*order)
                        .withColumn("_task", F.spark_partition_id())
                        .withColumn("_mono", F.monotonically_increasing_id()))
    per_task = sorted_df.groupBy("_task").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("_task", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
                              .alias("_start"))
    within = F.col("_mono") - F.shiftleft(F.col("_task").cast("long"), 33)
    return (sorted_df.join(F.broadcast(offsets), "_task")
            .withColumn(name, (F.col("_start") + within + F.lit(1)).cast("long"))
            .drop("_task", "_mono", "_start"))
