"""Removing lines that stand in several documents.

Two Bloom filters hold the hashes of lines seen once and seen again. Only lines
that the second filter takes for repeated are shuffled, with their document's
id. There the exact key decides: a line in two or more documents stays in the
one with the smallest id. The filters have a fixed size; when they fill up,
more lines are shuffled, and the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import as_bytes, kept, read_corpus, slices
from .filters import KEYS_SCHEMA, once_and_twice, packed
from .words import WHITE

#: Code points that a line's key needs at least.
LEAST_LENGTH = 10
#: Parts in which the documents of a repeated line are joined with it.
PARTS = 16
_CONTINUATION = bytes(range(0x80, 0xC0))


def line_key(line: bytes) -> bytes | None:
    """What equal lines have in common: the line without white space at its
    ends, A-Z lower-cased, as a 16-byte digest. None for short lines."""
    key = line.strip(WHITE).lower()
    if len(key) < LEAST_LENGTH or len(key.translate(None, _CONTINUATION)) < LEAST_LENGTH:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _keys(text: bytes) -> set[bytes]:
    return {k for k in map(line_key, text.split(b"\n")) if k}


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _pack_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys: list[bytes] = []
    for batch in slices(batches):
        for text in as_bytes(batch.column(0)):
            keys += _keys(text)
        if len(keys) > 100_000:
            yield packed(_hashes(keys))
            keys = []
    if keys:
        yield packed(_hashes(keys))


def repeated_lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc_id`` and ``keys``, an array of the line keys that the document
    loses, for each document that loses any."""
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    twice = docs.sparkSession.sparkContext.broadcast(
        once_and_twice(texts.select("text").mapInArrow(_pack_lines, KEYS_SCHEMA))[1])

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, keys = [], []
            for i, text in enumerate(as_bytes(batch.column(1))):
                own = list(_keys(text))
                if own:
                    found = np.flatnonzero(twice.value.may_hold(_hashes(own)))
                    ids += [i] * len(found)
                    keys += [own[k] for k in found]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(ids, pa.int64())), pa.array(keys, pa.binary())],
                                             ["doc_id", "key"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    lines = kept(texts.mapInArrow(suspects, f"doc_id {id_type}, key binary"))
    first = (lines.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").select("key", "first"))
    # A line that a large share of the corpus has is joined in parts.
    parts = first.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    lines = lines.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
    return lines.join(parts, ["key", "part"]).where("doc_id > first").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def _without(text: bytes, keys: set[bytes]) -> tuple[int, int, bytes]:
    """Lines before, lines dropped, and the text that stays."""
    lines = text.split(b"\n")
    if not keys:
        return len(lines), 0, text
    staying = [x for x in lines if line_key(x) not in keys]
    return len(lines), len(lines) - len(staying), b"\n".join(staying)


def _apply(docs: DataFrame, id_column: str, text_column: str, columns: str,
           describe: Callable[[int, int, bytes], tuple]) -> DataFrame:
    lost = repeated_lines(docs, id_column, text_column)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).join(lost, "doc_id", "left")
    names = ["doc_id", *(x.split()[0] for x in columns.split(", "))]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [describe(*_without(text, set(keys or ())))
                     for text, keys in zip(as_bytes(batch.column(1)), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x) for x in zip(*found))], names)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(work, f"doc_id {id_type}, {columns}")


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and ``text`` without the repeated
    lines, for every row of ``docs``.

    A line counts by its key (:func:`line_key`). All lines of a key that two
    documents hold go, except in the document with the smallest id. Null is one
    empty line. Rows without an id keep all lines and take none from others;
    rows of the same id count as one document. Other columns are ignored.
    """
    return _apply(docs, id_column, text_column, "n_lines long, n_dropped long, text string",
                  lambda n, dropped, text: (n, dropped, text.decode()))


def with_lines_dropped(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with all columns, its texts without the repeated lines. Texts
    that lose nothing stay as they are, null included."""
    lost = repeated_lines(docs, id_column, text_column).toDF(id_column, "_keys")
    rows = docs.join(lost, id_column, "left").select(*docs.columns, "_keys")
    place = docs.columns.index(text_column)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [text if not keys else _without(text.encode(), set(keys))[2].decode()
                     for text, keys in zip(batch.column(place).to_pylist(), batch.column(len(docs_columns)).to_pylist())]
            columns = batch.columns[:-1]
            columns[place] = pa.array(found, pa.string())
            yield pa.RecordBatch.from_arrays(columns, docs_columns)

    docs_columns = docs.columns
    return rows.mapInArrow(work, docs.schema)


def line_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """As :func:`drop_repeated_lines`, with ``kept_sha256`` for the text."""
    return _apply(docs, id_column, text_column, "n_lines long, n_dropped long, kept_sha256 string",
                  lambda n, dropped, text: (n, dropped, hashlib.sha256(text).hexdigest()))


def line_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """What line deduplication leaves of every document."""
    return line_digests(read_corpus(spark, folder))
