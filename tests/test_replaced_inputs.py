"""Results follow their inputs: a replaced file, a wrong clock, exact limits."""

from __future__ import annotations

import datetime as dt

from helpers import prospects_df

from leadspark.operators import ledger
from leadspark.plans import leads, models


def write_snapshot(spark, folder, visits):
    """A made-up snapshot with one customer for each number of visits."""
    rows = prospects_df(spark, [{"loan_page_visits": v, "actually_took_loan": int(v > 5)} for v in visits])
    rows.coalesce(1).write.mode("overwrite").parquet(f"{folder}/prospects.parquet")


def test_scores_and_metrics_follow_a_replaced_snapshot(spark, tmp_path):
    first, second = str(tmp_path / "a"), str(tmp_path / "b")
    write_snapshot(spark, first, [1, 2, 3, 9])
    old = leads.score_leads_job(spark, first)
    assert old.count() == 4
    models.roc_auc_job(spark, first).collect()
    for folder in (first, second):
        write_snapshot(spark, folder, range(12))
    again, fresh = (leads.score_leads_job(spark, x).orderBy("customer_id").collect() for x in (first, second))
    assert again == fresh and all(r.intent_score is not None for r in again)
    assert models.roc_auc_job(spark, first).collect() == models.roc_auc_job(spark, second).collect()
    assert old.count() == 4  # an earlier result stays readable


def test_life_events_at_their_limits(spark):
    def events(category, before, after):
        rows = [("c", m, category, a, 1) for m, a in enumerate([*before, *after], start=1) if a]
        series = spark.createDataFrame(rows, "customer_id string, month int, category string, amount long, txn_count long")
        return ledger.detect_life_events(series).first().events

    assert events("salary", [30000] * 3, [33000] * 3) == ["salary_hike"]
    assert events("salary", [30000] * 3, [33000, 33000, 32999]) == []
    assert events("education", [100, 0, 0], [150, 0, 0]) == ["education_increase"]
    assert events("education", [100, 0, 0], [149, 0, 0]) == []
    assert events("medical", [10, 10, 10], [0, 30, 0]) == ["medical_spike"]
    assert events("medical", [10, 10, 10], [29, 29, 29]) == []
    assert events("shopping", [10, 10, 11], [31, 0, 0]) == ["marriage"]
    assert events("rent", [0, 0, 0], [1, 0, 0]) == ["new_rent"]
    assert events("investments_sip", [1, 0, 0], [0, 0, 0]) == ["investment_maturity"]
    assert events("insurance_premium", [1, 0, 0], [0, 0, 1]) == []
