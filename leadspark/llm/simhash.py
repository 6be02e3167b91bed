"""SimHash fingerprints with DataFrame expressions only.

The terms of a text are its pairs of neighbouring words. Every term is hashed to
128 bits and votes on each bit of the fingerprint with its weight, for 1 or
against it. Texts that share most terms then differ in few bits.

Votes are counted two to a 64-bit integer, so that a text needs 64 sums. They
are added up where the text is read, and only those sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
_LANES = 0x0000000100000001
_WHITE = r"[\x20\x09-\x0D]+"


def fingerprints(docs: DataFrame, text_column: str = "text", carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``carried`` columns and ``fingerprint`` (two 64-bit integers in an
    array) for every row of ``docs``.

    Pairs with a word of more than three letters weigh twice as much as others.
    A single word is its own term. Null and empty texts share one fingerprint,
    as equal texts always do. Repeated rows stay repeated.
    """
    words = docs.select(F.monotonically_increasing_id().alias("_row"), *carried,
                        F.split(F.coalesce(F.col(text_column), F.lit("")), _WHITE).alias("_words"))
    pair = F.arrays_zip(F.col("_words").alias("a"), F.slice("_words", F.lit(2), F.size("_words")).alias("b"))
    terms = (words.select("_row", *carried, F.explode(pair).alias("t"))
             .select("_row", *carried, F.xxhash64("t.a", "t.b").alias("h0"), F.xxhash64("t.b", "t.a", F.lit(1)).alias("h1"),
                     F.when(F.greatest(F.length("t.a"), F.length("t.b")) > 3, 2).otherwise(1).cast("long").alias("w")))
    votes = terms.groupBy("_row", *carried).agg(
        F.sum("w").alias("all"),
        *(F.expr(f"sum((shiftright(h{k}, {i}) & {_LANES}L) * w)").alias(f"v{k}_{i}") for k in (0, 1) for i in range(32)))

    def half(k: int) -> str:
        low = " | ".join(f"if(2 * (v{k}_{i} & 4294967295L) > all, {1 << i}L, 0L)" for i in range(32))
        high = " | ".join(f"if(2 * shiftright(v{k}_{i}, 32) > all, {1 << i}L, 0L)" for i in range(32))
        return f"shiftleft({high}, 32) | ({low})"

    return votes.select(*carried, F.expr(f"array({half(0)}, {half(1)})").alias("fingerprint"))


def as_text(fingerprint: str) -> Column:
    """A fingerprint column as 32 hexadecimal digits."""
    return F.lower(F.concat(*(F.lpad(F.hex(F.col(fingerprint)[k]), 16, "0") for k in (0, 1))))


def differing_bits(a: Column, b: Column) -> Column:
    """The Hamming distance of two fingerprints."""
    return sum((F.bit_count(a[k].bitwiseXOR(b[k])) for k in (0, 1)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits: 1 for equal texts, about a half for unrelated ones."""
    return 1 - differing_bits(a, b) / BITS


def similar_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs ``a``, ``b`` of distinct fingerprints in ``prints`` that differ
    in at most ``radius`` bits.

    The bits are cut into ``radius + 2`` blocks, of which such a pair has two
    alike at least. There is a table for every two blocks, keyed by their bits,
    and only fingerprints with one key are compared.
    """
    distinct = prints.select("fingerprint").where("fingerprint is not null").distinct()
    bits = distinct.withColumn("bits", F.concat(*(F.lpad(F.conv(F.hex(F.col("fingerprint")[k]), 16, 2), 64, "0") for k in (0, 1))))
    n = radius + 2
    cuts = [BITS * i // n for i in range(n + 1)]
    keys = [F.concat(F.lit(f"{i},{j}:"), *(F.substring("bits", cuts[x] + 1, cuts[x + 1] - cuts[x]) for x in (i, j)))
            for i, j in combinations(range(n), 2)]
    table = bits.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    pairs = table.toDF("a", "key").join(table.toDF("b", "key"), "key").where("a < b")
    return pairs.where(differing_bits(F.col("a"), F.col("b")) <= radius).select("a", "b").distinct()
