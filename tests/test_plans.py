"""Physical plans stay JVM-side, prune columns and push filters."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from leadspark.operators import leads as L
from leadspark.plans import leads, ledger, materialize


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = leads.monthly_income_job(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "upi_groceries" not in plan
    assert "ReadSchema" in plan


def test_ledger_postings_are_dealt_out_before_copies_are_removed(spark, monkeypatch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    monkeypatch.setattr(ledger, "LEDGER_BYTES_IN_TASK", 1 << 14)
    plan = _plan(ledger.compute_spend_series(spark, base))
    assert plan.rindex("Exchange hashpartitioning(") > plan.rindex("HashAggregate(")
    tasks = -(-materialize.input_bytes(spark, base, "upi_txns") // (1 << 14))
    assert tasks > 1 and f", {tasks}), REPARTITION_BY_NUM" in plan


def test_tier_filter_prunes_partitions_of_written_table(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    leads.scored_leads(spark, base)
    written = spark.read.parquet(materialize.table_location(spark, base, "scored_leads",
                                                            ["prospects"]))
    hot = L.filter_leads(written, "hot")
    plan = _plan(hot)
    assert "PartitionFilters: [isnotnull(rag_status" in plan and "Hot" in plan
    assert hot.where(F.col("rag_status") != "Hot").count() == 0


def test_rank_window_is_partitioned_by_bucket(spark, monkeypatch):
    import re

    from leadspark.operators import ranking
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 10)
    df = spark.range(0, 500).select((F.col("id") % 97).cast("double").alias("v"))
    ranks, n_values = ranking.average_ranks(df, "v")
    assert n_values == 97
    plan = _plan(ranks)
    # The running sum over distinct values is the window ordered by _value;
    # it must be partitioned by _bucket (the other windows run over at most
    # one row per bucket).
    value_windows = [ln for ln in plan.split("\n") if "Window [" in ln and "_value" in ln]
    assert value_windows
    assert all(re.search(r"\], \[[^\[\]]*_bucket#\d+[^\[\]]*\], \[_value", ln)
               for ln in value_windows)


def test_lookup_reads_only_the_parts_of_its_ids(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table, parts = leads.leads_by_id(spark, base, part_bytes=2_000)
    assert parts > 10
    ids = ["CUST000000001", "CUST000000005", "cust000000005"]
    found = L.with_ids(table, ids, parts)
    assert sorted(r.customer_id for r in found.collect()) == ids[:2]
    plan = _plan(found)
    assert "PartitionFilters: [id_part" in plan and "PushedFilters: [In(customer_id" in plan
    assert found.select(F.input_file_name()).distinct().count() <= 2
    assert table.count() == leads.scored_leads(spark, base).count()


def test_ranks_are_counted_without_whole_rows(spark, monkeypatch):
    from leadspark.operators import ranking
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    read, count = [], ranking.average_ranks
    monkeypatch.setattr(ranking, "average_ranks", lambda df, value: read.append(df.columns) or count(df, value))
    leads.compute_scored_leads(spark, base)
    assert read == [["customer_id", "intent_value"]]
