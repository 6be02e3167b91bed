"""Reading and writing tables: exact round trips through CSV and Parquet."""

from __future__ import annotations

import os
import tempfile

import pytest

from helpers import prospects_df
from leadspark.sources import tables
from leadspark.sources.schemas import PROSPECTS


def test_csv_round_trip_keeps_none_text_and_nulls(spark):
    # Made-up rows: one with the text None and one with missing optional values.
    df = prospects_df(spark, [{"products_viewed": "None", "name": "A, with comma"},
                              {"pct_income_spent_within_3_days": None, "products_viewed": "Auto Loan"}])
    path = os.path.join(tempfile.mkdtemp(prefix="leadspark-io-test-"), "p.csv")
    tables.write_table(df, path, fmt="csv")
    back = tables.read_prospects(spark, path, fmt="csv")
    assert back.schema == PROSPECTS
    assert sorted(back.collect()) == sorted(df.collect())


def test_parquet_schema_check(spark):
    df = prospects_df(spark, [{}]).drop("credit_score")
    path = os.path.join(tempfile.mkdtemp(prefix="leadspark-io-test-"), "p.parquet")
    tables.write_table(df, path)
    with pytest.raises(tables.SchemaMismatch):
        tables.read_prospects(spark, path)


def test_read_scored_fills_numbers(spark):
    df = spark.createDataFrame([(12, None, "Hot")], "customer_id int, composite_score double, rag_status string")
    path = os.path.join(tempfile.mkdtemp(prefix="leadspark-io-test-"), "s.parquet")
    tables.write_table(df, path)
    row = tables.read_scored(spark, path).first()
    assert (row.customer_id, row.composite_score, row.rag_status) == ("12", 0.0, "Hot")


def test_monthly_series_round_trip(spark):
    df = spark.createDataFrame([("C1", 1, "rent", 100, 1), ("C1", 2, "rent", 50, 2)],
                               "customer_id string, month int, category string, amount bigint, "
                               "txn_count bigint")
    root = tempfile.mkdtemp(prefix="leadspark-io-test-")
    tables.write_table(df, os.path.join(root, "p"), partition_by=["month"])
    tables.write_table(df, os.path.join(root, "c"), fmt="csv")
    for back in (tables.read_monthly_series(spark, os.path.join(root, "p")),
                 tables.read_monthly_series(spark, os.path.join(root, "c"), fmt="csv")):
        assert sorted(back.collect()) == sorted(df.collect())


def test_ingest_rejects_bad_snapshot_before_writing(spark):
    from pyspark.sql import functions as F

    from leadspark.plans import leads
    from leadspark.session import output_dir
    folder = tempfile.mkdtemp(prefix="leadspark-io-test-")
    # A made-up snapshot whose credit score arrives as text.
    bad = prospects_df(spark, [{}]).withColumn("credit_score", F.col("credit_score").cast("string"))
    tables.write_table(bad, os.path.join(folder, "prospects.parquet"))
    target = output_dir(spark, "prospects_clean").replace("file:", "")

    def state():
        return os.path.getmtime(target) if os.path.exists(target) else None

    before = state()
    with pytest.raises(tables.SchemaMismatch):
        leads.ingest_prospects_job(spark, folder)
    assert state() == before


def test_zone_aware_timestamp_reads_are_accepted(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    key = "spark.sql.parquet.inferTimestampNTZ.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        df = tables.upi_txns(spark, base)
        assert df.schema["txn_ts"].dataType.simpleString() == "timestamp_ntz"
        assert df.count() > 0
    finally:
        spark.conf.set(key, previous)
