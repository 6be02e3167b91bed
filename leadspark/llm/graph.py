"""Connected components of an edge table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import kept


#: Links that one task handles.
LINKS_IN_TASK = 1 << 18


def in_tasks(links: DataFrame, n: int) -> DataFrame:
    """``links``, of which there are about ``n``, in as few tasks as these need;
    otherwise every shuffle of a short table leaves files for each partition."""
    return links.coalesce(max(1, math.ceil(n / LINKS_IN_TASK)))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every
    node of ``edges`` (two columns) that has another neighbour.

    Large-star and small-star steps (Kiveris et al., 2014) turn every component
    into a star around its smallest node in a number of rounds that grows with
    the logarithm of its diameter. Each round joins and aggregates by node and
    is written to the checkpoint folder.
    """
    def state_of(links: DataFrame) -> tuple[DataFrame, tuple]:
        table = kept(links.where("high > low").distinct())
        now = tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        return in_tasks(table, now[0]), now

    stars, now = state_of(edges.select(F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")))
    before = None
    while now != before and now[0]:
        both = stars.union(stars.select("low", "high")).toDF("x", "y")
        least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        large = in_tasks(both.where("y > x").join(least, "x").select(F.col("y").alias("high"), F.col("m").alias("low")), now[0])
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = in_tasks(large.join(least, "high").select(F.col("low").alias("high"), F.col("m").alias("low")), now[0])
        before = now
        stars, now = state_of(small.union(least.select("high", "m")))
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")) \
        .union(stars.select("low", "low").distinct())
