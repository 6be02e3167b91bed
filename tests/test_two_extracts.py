"""Comparisons of two extracts, on made-up scored rows."""

from __future__ import annotations

from leadspark.operators.portfolio import tier_backtest, tier_migration
from leadspark.plans import leads

SCORED = "customer_id string, rag_status string, composite_score double, actually_took_loan int"


def test_movers_and_conversion(spark):
    before = spark.createDataFrame([("a", "Hot", 80.0, 0), ("b", "Warm", 50.0, 0), ("c", "Cold", 10.0, 0),
                                    ("d", "Hot", 90.0, 1), ("gone", "Hot", 85.0, 0), ("e", "Hot", 81.0, 0)], SCORED)
    after = spark.createDataFrame([("a", "Warm", 60.0, 1), ("b", "Hot", 75.0, 0), ("c", "Cold", 12.0, 0),
                                   ("d", "Hot", 91.0, 1), ("new", "Cold", 1.0, 1), ("e", "Cold", 5.0, 0)], SCORED)
    assert sorted(map(tuple, tier_migration(before, after).collect())) == [
        ("a", "Hot", "Warm", 80.0, 60.0, "down"), ("b", "Warm", "Hot", 50.0, 75.0, "up"),
        ("e", "Hot", "Cold", 81.0, 5.0, "down")]
    assert sorted(map(tuple, tier_backtest(before, after).collect())) == [
        ("Cold", 1, 0, 0.0, 0.0, 0.0), ("Hot", 2, 1, 50.0, 35.0, 0.7), ("Warm", 1, 0, 0.0, 10.0, 0.1)]
    assert [r.leads for r in tier_backtest(before.limit(0), after).collect()] == [0, 0, 0]


def test_jobs_on_the_tables(spark, sf0001):
    moved = leads.tier_migration_job(spark, sf0001)
    assert moved.where("tier_before = tier_after").count() == 0
    assert moved.count() == moved.select("customer_id").distinct().count()
    tested = leads.tier_backtest_job(spark, sf0001).collect()
    assert len(tested) == 3 and all(r.converted <= r.leads for r in tested)
