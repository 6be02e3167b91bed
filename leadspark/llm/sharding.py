"""Shards of nearly equal size by fixed virtual slots.

Records are hashed into thousands of slots, which never change. Bytes are added
up by slot, and a map from slot to shard, written as a table with a version,
says where the slots go. Rebalancing edits that map: it moves as few slots as it
needs from full shards to empty ones and writes the next version. Records are
never assigned one by one, so the map is all that readers and writers share.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import output_dir
from .corpus import kept, read_corpus

SLOTS = 16_384
#: A shard may exceed the mean by this share before slots move away from it.
TOLERANCE = 0.01


def balanced(sizes: Mapping[int, int], n_shards: int, old: Mapping[int, int] | None = None,
             tolerance: float = TOLERANCE) -> dict[int, int]:
    """A shard for every slot, with shards of nearly equal size.

    Slots stay in their shard of the ``old`` map while it has room. The others
    go to the smallest shard, the largest slots first.
    """
    limit = (1 + tolerance) * sum(sizes.values()) / n_shards
    load, placed = [0] * n_shards, {}
    largest_first = sorted(sizes, key=lambda slot: (-sizes[slot], slot))
    for slot in largest_first if old else ():
        shard = old.get(slot, n_shards)
        if shard < n_shards and load[shard] + sizes[slot] <= limit:
            placed[slot] = shard
            load[shard] += sizes[slot]
    heap = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(heap)
    for slot in largest_first:
        if slot not in placed:
            size, shard = heapq.heappop(heap)
            placed[slot] = shard
            heapq.heappush(heap, (size + sizes[slot], shard))
    return placed


def write_map(spark: SparkSession, path: str, placed: Mapping[int, int], version: int) -> DataFrame:
    """Adds a version of the slot-to-shard map to the table at ``path``."""
    rows = spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int")
    rows.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(path)
    return rows


def read_map(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, dict[int, int]]:
    """A version of the map, by default the latest, and its number."""
    table = spark.read.parquet(path)
    version = table.agg(F.max("version")).first()[0] if version is None else version
    return version, {r.virtual_slot: r.shard for r in table.where(F.col("version") == version).collect()}


def with_slots(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text and 8 more), ``text_crc32``
    and ``virtual_slot`` for every row. Id and checksum choose the slot, so that
    neither a frequent text nor rows without an id crowd one."""
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    return (docs.select(F.col(id_column).alias("doc_id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
            .withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int")))


def shard(docs: DataFrame, map_path: str, n_shards: int, id_column: str = "doc_id", text_column: str = "text",
          slots: int = SLOTS) -> DataFrame:
    """Shards of nearly equal bytes for all rows of ``docs``.

    Returns the columns of :func:`with_slots` with ``shard`` and ``slot``, the
    row's place in its shard, counted from 0 without gaps. Null texts have a
    size of 8. An existing map at ``map_path`` is rebalanced for these rows and
    its next version written. An empty table gives no rows. A single record
    larger than a shard's share stays whole.
    """
    spark = docs.sparkSession
    rows = kept(with_slots(docs, id_column, text_column, slots))
    found = rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    sizes, counts = ({r.virtual_slot: r[k] for r in found} for k in ("size", "n"))
    try:
        version, old = read_map(spark, map_path)
    except AnalysisException:
        version, old = 0, None
    placed = balanced({slot: sizes.get(slot, 0) for slot in range(slots)}, n_shards, old)
    write_map(spark, map_path, placed, version + 1)
    starts, used = [], [0] * n_shards
    for slot in sorted(sizes):
        starts.append((slot, placed[slot], used[placed[slot]]))
        used[placed[slot]] += counts[slot]
    where = spark.createDataFrame(starts, "virtual_slot int, shard int, start long")
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (rows.withColumn("place", place).join(F.broadcast(where), "virtual_slot")
            .withColumn("slot", F.col("start") + F.col("place") - 1).drop("start", "place"))


def shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size. Each run starts a map
    of its own, so that the same documents get the same shards again."""
    path = output_dir(spark, "shard_maps", uuid.uuid4().hex)
    return shard(read_corpus(spark, folder), path, 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
