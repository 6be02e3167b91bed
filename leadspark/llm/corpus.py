"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

import ctypes
import gc
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir

#: Rows that a task handles at once after leaving Arrow; bounds the Python
#: objects alive at a time when texts are long.
ROWS_AT_ONCE = 256


#: What a Python worker keeps for the next task of the same operator. Tasks of
#: other operators drop it, as the worker would otherwise hold it to its end.
remembered: dict = {}


def library_on_workers(spark: SparkSession) -> None:
    """Let Python workers that see this folder import the library from it; on
    a cluster without a shared copy, submit it with ``--py-files``."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = spark.sparkContext.environment
    paths = [x for x in environment.get("PYTHONPATH", "").split(os.pathsep) if x]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([root, *paths])


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """A corpus table of ``folder``."""
    library_on_workers(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder.

    Later jobs read the written rows, so that they neither repeat the work
    nor lose it with an executor. Spark removes the files when nothing refers
    to them any more, if ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is on.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _hand_back() -> None:
    """Return what earlier tasks have freed to the system. A Python worker serves
    one task after the other, and would otherwise keep the most that any took."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE, remember: bool = False) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for a task that uses what is
    ``remembered`` or does without it."""
    if not remember:
        remembered.clear()
    _hand_back()
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 of a text column; null counts as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def as_text(column: pa.Array) -> list[str]:
    """A text column with null as empty text."""
    return [x or "" for x in column.to_pylist()]
