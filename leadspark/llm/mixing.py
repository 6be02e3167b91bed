"""Mixing sources to target weights.

Each source's documents are shuffled and laid end to end. The mix takes as many
whole passes over them as fit into the source's target, and of one more pass the
words from the start that are still missing. Every source, however small,
therefore gets its target to the word, at any size of the corpus.

What it takes of a source is cut into blocks of equally many words, and the
blocks of all sources are put in one order by van der Corput points: numbered
source after source, a block stands where the reversed bits of its number say.
Every source is then spread evenly over the mix, so that any stretch of it holds
the sources in about their shares.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import kept, read_corpus
from .running import running_total

#: Weights that sources get in turn, in the order of their names.
WEIGHTS = (3, 1, 2)
#: Words in the mix for each word of the corpus, and uses of a word at most.
SHARE, MOST = 1.5, 2
#: Words of a block of the schedule, and bits that number the blocks.
BLOCK_WORDS, BLOCK_BITS = 10_000, 62
#: Parts in which shuffled documents of a source are counted.
PARTS = 1 << 10
#: Sources up to which their sizes and targets are sent to every task.
BROADCAST_SOURCES = 100_000


def _unit(total: float, split: Callable[[float], tuple[float, float]]) -> float:
    """Words for each unit of weight, so that all sources get ``total``.
    ``split`` gives, for a number of words, what the sources get that it would
    fill up, and the weight of the others."""
    unit = 0.0
    while True:
        full, weight = split(unit)
        following = (total - full) / weight if weight else unit
        if following <= unit * (1 + 1e-12):
            return unit
        unit = following


def targets(sizes: Sequence[int], weights: Sequence[int], share: float = SHARE, most: float = MOST) -> list[float]:
    """Words that the mix takes of each source: ``share`` of all words by
    weight; what exceeds ``most`` times a source's size goes to the others."""
    def split(unit: float) -> tuple[float, float]:
        full = [w * unit >= most * n for n, w in zip(sizes, weights)]
        return sum(most * n for n, x in zip(sizes, full) if x), sum(w for w, x in zip(weights, full) if not x)

    unit = _unit(min(share, most) * sum(sizes), split)
    return [float(min(w * unit, most * n)) for n, w in zip(sizes, weights)]


def _sources(rows: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """``name``, ``source_index``, ``source_size``, ``target`` and ``first_block``
    (number of its first block) of every source."""
    spark = rows.sparkSession
    found = kept(rows.groupBy("source").agg(F.sum("size").alias("source_size")).orderBy(F.col("source").asc_nulls_last())
                 .withColumn("place", F.monotonically_increasing_id()))
    # A place is a partition's number and a row's number in it, in 33 bits.
    part, before, starts = F.shiftright("place", 33), 0, []
    for r in found.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts.append((r["part"], before))
        before += r["count"]
    starts = F.broadcast(spark.createDataFrame(starts, "part long, before long"))
    found = (found.join(starts, part == F.col("part"))
             .withColumn("source_index", F.expr(f"before + (place & {(1 << 33) - 1})"))
             .withColumn("weight", F.expr(f"array({', '.join(map(str, weights))})[cast(source_index % {len(weights)} as int)]"))
             .selectExpr("source as name", "source_index", "source_size", "weight"))
    found = kept(found)

    def split(unit: float) -> tuple[float, float]:
        full = F.col("weight") * F.lit(unit) >= most * F.col("source_size")
        sums = found.agg(F.sum(F.when(full, most * F.col("source_size"))), F.sum(F.when(~full, F.col("weight")))).first()
        return sums[0] or 0, sums[1] or 0

    total = found.agg(F.sum("source_size")).first()[0] or 0
    unit = _unit(min(share, most) * total, split)
    found = found.withColumn("target", F.least(F.col("weight") * F.lit(unit), (most * F.col("source_size")).cast("double"))).drop("weight")
    found = found.withColumn("blocks", F.ceil(F.col("target") / BLOCK_WORDS)).withColumn("thousand", F.shiftright("source_index", 10))
    found = running_total(found, [], "thousand", ["source_index"], "blocks", "first_block").drop("blocks", "thousand")
    return F.broadcast(found) if before <= BROADCAST_SOURCES else found


def _slot(block: str) -> str:
    """SQL for the place of a block: its number with the order of bits reversed."""
    return f"cast(conv(reverse(lpad(bin({block}), {BLOCK_BITS}, '0')), 2, 10) as long)"


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
        weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: int = MOST, keep: Sequence[str] = ()) -> DataFrame:
    """How much of every row of ``docs`` the mix takes.

    Columns: ``doc_id``, ``size`` (words of the text, 0 for null),
    ``source_size``, ``target`` (words that the mix should take of its source),
    ``taken`` (words that it takes of this row, at most ``most`` times its size)
    and ``slots`` (for each time that it takes words of the row, the slot of the
    block in which they begin; the mix is read by ascending slot). Sources weigh ``weights`` in turn by name; rows without a source are
    the last one. The shuffle follows the ids, so reruns agree. Columns in
    ``keep`` follow, others are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = kept(docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
                            F.struct(F.lit(0).alias("_none"), *keep).alias("further")))
    sources = _sources(rows, weights, share, most)
    placed = (rows.join(sources, rows.source.eqNullSafe(sources.name)).drop("name")
              .withColumn("shuffled", F.xxhash64("doc_id", "size")))
    placed = placed.withColumn("part", F.shiftright("shuffled", 64 - int(math.log2(PARTS))))
    placed = running_total(placed, ["source_index"], "part", ["shuffled", "doc_id", "size", "further"], "size", "start")
    passes = "if(source_size = 0, 0, cast(round(target) as long) div source_size)"
    return (placed.withColumn("passes", F.expr(passes))
            .withColumn("missing", F.expr("cast(round(target) as long) - passes * source_size - start"))
            .withColumn("taken", F.expr("passes * size + greatest(0, least(size, missing))"))
            .withColumn("slots", F.expr(f"transform(slice(sequence(0, {most}), 1, cast(ceil(taken / nullif(size, 0)) as int)), "
                                        f"again -> {_slot('first_block + (again * source_size + start) div ' + str(BLOCK_WORDS))})"))
            .withColumn("slots", F.coalesce("slots", F.array().cast("array<long>")))
            .select("doc_id", "size", "source_size", "target", "taken", "slots", *(F.col("further")[x].alias(x) for x in keep)))


def mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document."""
    return mix(read_corpus(spark, folder))
