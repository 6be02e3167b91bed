"""Values measured from the feeds, on hand-worked ledger rows made up here."""

from __future__ import annotations

import datetime as dt

from helpers import prospects_df
from leadspark.operators import feeds, scoring
from leadspark.sources.schemas import UPI_TXNS

T0 = dt.datetime(2026, 7, 30, 12)


def ledger(spark, rows):
    """Rows: customer, direction, hours after the end of July begins, amount, status."""
    table = [(i, c, T0 + dt.timedelta(hours=h), T0, d, None, a, s, "x", None) for i, (c, d, h, a, s) in enumerate(rows)]
    return spark.createDataFrame([*table, table[0], table[1]], UPI_TXNS)  # two postings are delivered twice


def test_spend_velocity_of_hand_worked_rows(spark):
    ok = "SUCCESS"
    rows = [
        ("a", "CR", 0, 1000, ok), ("a", "CR", 1, 1000, ok), ("a", "CR", -5, 900, ok),  # the first of the largest
        ("a", "DR", 0, 500, ok),  # not after the credit
        ("a", "DR", 72, 300, ok), ("a", "DR", 72.01, 200, ok), ("a", "DR", 99, 900, "FAILED"), ("a", "DR", 239.9, 500, ok),
        ("a", "CR", 48, 100, ok), ("a", "DR", 49, 100, ok),  # August: spent at once, and it counts for July too
        ("b", "CR", 0, 1000, ok), ("b", "DR", 28 * 24 + 1, 5000, ok), ("b", "DR", 5, None, ok),
        ("c", "DR", 5, 10, ok), ("d", "CR", -24 * 60, 10, ok)]
    found = {(r.customer_id, r.month): tuple(r)[2:] for r in feeds.spend_velocity(ledger(spark, rows)).collect()}
    assert found == {("a", 1): (1000, 30, 0.4, 9), ("a", 2): (100, 1, 1.0, 1), ("b", 1): (1000, 30, 0.0, 28)}


def test_a_large_account_is_summed_before_it_is_sorted(spark):
    large = spark.range(60_000).selectExpr(
        "id AS txn_id", "if(id % 3 = 0, 'large', concat('c', id % 500)) AS customer_id",
        "TIMESTAMP_NTZ'2026-07-01' + make_dt_interval(0, 0, id % 200000, 0) AS txn_ts", "TIMESTAMP_NTZ'2026-07-01' AS posted_at",
        "if(id % 1000 < 3, 'CR', 'DR') AS direction", "CAST(null AS string) AS category", "10L AS amount", "'SUCCESS' AS status",
        "'x' AS counterparty_vpa", "CAST(null AS string) AS note")
    found = feeds.spend_velocity(large)
    assert found.where("customer_id = 'large'").collect()[0].days_to_depletion == 1
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("Aggregate [customer_id", plan.index("Window"))  # the window reads sums


def test_feeds_replace_snapshot_values(spark):
    people = prospects_df(spark, [{"customer_id": "a", "salary_credits": 9, "upi_rent": 7, "salary_hike_detected": 1, "loan_page_visits": 4}, {"customer_id": "b"}])
    series = spark.createDataFrame([("a", 1, "salary", 100, 1), ("a", 5, "salary", 205, 1), ("a", 4, "rent", 59, 1), ("z", 1, "rent", 6, 1)],
                                   "customer_id string, month int, category string, amount long, txn_count long")
    clicks = spark.createDataFrame([("a", 2, 1, 0, 1, 3), ("b", 0, 0, 0, 0, 30)], "customer_id string, " + ", ".join(f"{c} int" for c in feeds.INTENT_FEATURES))
    rows = feeds.with_feed_values(people, series, clicks)
    a, b = scoring.row_scores(rows).sort("customer_id").collect()
    assert (a.salary_credits, a.upi_rent, a.loan_page_visits, a.last_visit_days_ago, a.propensity_score) == (50, 9, 2, 3, 50)
    assert (b.salary_credits, b.upi_rent, b.last_visit_days_ago, b.propensity_score, b.name) == (0, 0, 30, 0, "Test Person")
