"""Readers and writers for the lead-scoring tables.

Every reader takes the folder (or file) path as an argument. Parquet is the
default format; header CSV is accepted for the prospect snapshot, whose
absent values arrive as the literal text ``None``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import MONTHLY_SERIES, PROSPECTS, TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A snapshot lacks a required column or carries it with another type."""


def table_path(base: str, name: str) -> str:
    """Path of a named table inside a folder."""
    return os.path.join(base, f"{name}.parquet")


_TIMESTAMPS = (T.TimestampType(), T.TimestampNTZType())


def _compatible(actual: T.DataType, expected: T.DataType) -> bool:
    """Equal types; a timestamp read with or without a zone also passes
    (sessions differ in how they read zone-less Parquet timestamps)."""
    return actual == expected or (actual in _TIMESTAMPS and expected in _TIMESTAMPS)


def check_schema(df: DataFrame, expected: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every expected column is present
    with the expected type. Extra columns are allowed."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in expected.fields if f.name not in actual]
    retyped = [f"{f.name}: {actual[f.name].simpleString()} != {f.dataType.simpleString()}"
               for f in expected.fields
               if f.name in actual and not _compatible(actual[f.name], f.dataType)]
    if missing or retyped:
        raise SchemaMismatch(f"missing columns {missing}; retyped {retyped}")


def read_table(spark: SparkSession, base: str, name: str, check: bool = True) -> DataFrame:
    """Read one of the named Parquet tables from ``base`` and check its schema."""
    df = spark.read.parquet(table_path(base, name))
    if check and name in TABLE_SCHEMAS:
        expected = TABLE_SCHEMAS[name]
        check_schema(df, expected)
        actual = {f.name: f.dataType for f in df.schema.fields}
        if df.columns != expected.fieldNames() or any(
                actual[f.name] != f.dataType for f in expected.fields):
            df = df.select(*[F.col(f.name).cast(f.dataType) if actual[f.name] != f.dataType
                             else F.col(f.name) for f in expected.fields])
    return df


def read_prospects(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a prospect snapshot file or folder with the declared schema.

    Parquet is checked against the declared schema; CSV is parsed with it,
    keeping the text ``None`` as a string and reading empty cells as null.
    """
    if fmt == "csv":
        return (spark.read.schema(PROSPECTS)
                .option("header", True).option("escape", '"')
                .option("mode", "FAILFAST").csv(path))
    df = spark.read.parquet(path)
    check_schema(df, PROSPECTS)
    names = PROSPECTS.fieldNames()
    return df if df.columns == names else df.select(*names)


def prospects(spark: SparkSession, base: str) -> DataFrame:
    """The prospect snapshot of a folder."""
    return read_prospects(spark, table_path(base, "prospects"))


def upi_txns(spark: SparkSession, base: str) -> DataFrame:
    """The UPI ledger of a folder."""
    return read_table(spark, base, "upi_txns")


def page_events(spark: SparkSession, base: str) -> DataFrame:
    """The clickstream of a folder."""
    return read_table(spark, base, "page_events")


def pitch_replies(spark: SparkSession, base: str) -> DataFrame:
    """The model replies of a folder."""
    return read_table(spark, base, "pitch_replies")


def loan_products(spark: SparkSession, base: str) -> DataFrame:
    """The loan product catalog of a folder."""
    return read_table(spark, base, "loan_products")


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None,
                dynamic_partitions: bool = False,
                options: dict[str, str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing what was there. ``options`` go to
    the format's writer.

    With ``dynamic_partitions`` only the partitions present in ``df`` are
    replaced, so a rerun for one month leaves other months in place.
    """
    writer = df.write.mode("overwrite").format(fmt).options(**(options or {}))
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def read_scored(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a written scored table for serving: missing numbers become 0
    and the customer id is text."""
    if fmt == "csv":
        df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    else:
        df = spark.read.parquet(path)
    filled = df.na.fill(0)
    return filled.withColumn("customer_id", filled["customer_id"].cast("string"))


def read_monthly_series(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a written six-month series (customer, month, category, amount,
    count) with its declared schema; a Parquet series may be partitioned by
    month."""
    if fmt == "csv":
        return spark.read.schema(MONTHLY_SERIES).option("header", True).csv(path)
    df = spark.read.parquet(path)
    check_schema(df, MONTHLY_SERIES)
    return df.select(*MONTHLY_SERIES.fieldNames())
