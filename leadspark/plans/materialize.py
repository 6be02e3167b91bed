"""Materialized intermediate tables shared by many jobs.

Lead views and portfolio figures all read the scored table, and the ledger
jobs all read the monthly series. Each is written once per version of its
inputs (path, size and modification time of the input files) under the
shared output folder, and later jobs read the written table instead of
recomputing it. A serving copy is never rewritten, so a query that is still
reading it cannot lose its files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..policy import DEFAULT_POLICY
from ..session import output_dir
from ..sources.tables import table_path, write_table


#: Raise this when a rule outside the policy changes, so that stored tables
#: made by the old rule are not read any more.
RULES_VERSION = "2"


def _fs_status(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, p


def input_version(spark: SparkSession, base: str, tables: list[str]) -> str:
    """A short key for the current version of the named input tables and of
    the rules that are applied to them."""
    parts = [base, RULES_VERSION, repr(DEFAULT_POLICY)]
    for name in tables:
        fs, p = _fs_status(spark, table_path(base, name))
        summary = fs.getContentSummary(p)
        status = fs.getFileStatus(p)
        parts.append(f"{name}:{summary.getLength()}:{summary.getFileCount()}:"
                     f"{status.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def input_bytes(spark: SparkSession, base: str, name: str) -> int:
    """Size of a named input table's files."""
    fs, p = _fs_status(spark, table_path(base, name))
    return fs.getContentSummary(p).getLength()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a written table is complete (has its success marker)."""
    fs, p = _fs_status(spark, path.rstrip("/") + "/_SUCCESS")
    return fs.exists(p)


def table_location(spark: SparkSession, base: str, name: str, inputs: list[str]) -> str:
    """Folder of a materialized table for the current input version."""
    return output_dir(spark, "materialized", name, input_version(spark, base, inputs))


def reuse_or_build(spark: SparkSession, base: str, name: str, inputs: list[str],
                   build: Callable[[], DataFrame],
                   partition_by: list[str] | None = None,
                   options: dict[str, str] | None = None) -> DataFrame:
    """The written table for the current input version, writing it first
    when it does not exist yet."""
    path = table_location(spark, base, name, inputs)
    if not exists(spark, path):
        write_table(build(), path, partition_by=partition_by, options=options)
    return spark.read.parquet(path)
