"""Journeys, history, debts and drift on hand-worked rows made up here."""

from __future__ import annotations

import datetime as dt
import random

from helpers import prospects_df
from leadspark.operators import drift, journeys, ledger, ranking
from leadspark.sources.schemas import PAGE_EVENTS

T0 = dt.datetime(2026, 8, 30)
VIEW, CALC, START, SUBMIT = journeys.STEPS


def clicks(spark, rows):
    """Rows: customer, product, type, hours after T0, hours until received."""
    table = [(i, c, "s", T0 + dt.timedelta(hours=h), T0 + dt.timedelta(hours=h + late), kind, "/", product, 90, "web")
             for i, (c, product, kind, h, late) in enumerate(rows)]
    return spark.createDataFrame(table + table[:2], PAGE_EVENTS)  # two events are delivered twice


def test_journeys_follow_the_order_of_steps(spark):
    events = clicks(spark, [
        ("a", "Auto", CALC, 0, 0), ("a", "Auto", VIEW, 1, 0), ("a", "Auto", CALC, 3, 0), ("a", "Auto", SUBMIT, 4, 0),
        ("a", "Auto", START, 53, 0), ("a", "Auto", SUBMIT, 53, 0),  # a submission at the same moment counts
        ("b", "Auto", VIEW, 0, 0), ("b", "Auto", CALC, 30, 0), ("b", "Auto", START, 29, 0),
        ("c", "Home", SUBMIT, 0, 0), (None, "Home", VIEW, 0, 0), ("c", None, VIEW, 0, 0), ("c", "Home", "login", 0, 0)])
    found = {(r.product, r.step): (r.customers, r.median_hours) for r in journeys.application_journeys(events).collect()}
    assert found == {("Auto", 1): (2, None), ("Auto", 2): (2, 16.0), ("Auto", 3): (1, 50.0), ("Auto", 4): (1, 0.0),
                     **{("Home", step): (0, None) for step in (1, 2, 3, 4)}}
    assert journeys.application_journeys(events.limit(0)).count() == 0


def test_journeys_match_plain_python(spark):
    rng = random.Random(5)
    rows = [(rng.choice("aaabc"), rng.choice(["Auto", "Home"]), rng.choice(journeys.STEPS), rng.randrange(200), 0) for _ in range(300)]
    found = {(r.customer_id, r.product): r.reached for r in journeys.step_times(clicks(spark, rows)).collect()}
    for (customer, product), reached in found.items():
        now, expected = -1, []
        for step in journeys.STEPS:
            times = [h for c, p, kind, h, _ in rows if (c, p, kind) == (customer, product, step) and h >= now]
            if not times:
                break
            now = min(times)
            expected.append(T0 + dt.timedelta(hours=now))
        assert reached == expected


def test_debts_held_elsewhere_and_unknown_to_the_bureau(spark):
    people = prospects_df(spark, [
        {"customer_id": "a", "total_emi_burden": 50}, {"customer_id": "b", "total_emi_burden": 5, "credit_bureau_available": None},
        {"customer_id": "c", "total_emi_burden": 5, "credit_bureau_available": 0}, {"customer_id": "d", "total_emi_burden": None}])
    series = spark.createDataFrame([(c, 1, k, a, 1) for c in "abc" for k, a in (("emi_payments", 60), ("loan_repayments", 60), ("salary", 600))],
                                   "customer_id string, month int, category string, amount long, txn_count long")
    rows = {r.customer_id: tuple(r)[1:] for r in ledger.debt_exposure(people, series).collect()}
    assert rows == {"a": (20.0, 50, 30.0, 0.0, 50.0, 50.0), "b": (20.0, 5, 0.0, 15.0, 20.0, 20.0),
                    "c": (20.0, None, None, None, 20.0, 20.0), "d": (0.0, None, None, None, 0.0, None)}


def test_drift_keeps_its_laws(spark):
    before = spark.range(1000).selectExpr("id % 37 AS a", "if(id % 10 = 0, double('NaN'), id / 7) AS b", "CAST(null AS int) AS c")
    same = {r.column_name: tuple(r)[1:] for r in drift.snapshot_drift(before, before, ["a", "b", "c"]).collect()}
    assert same == {"a": (0.0, 0, 0), "b": (0.0, 100, 100), "c": (0.0, 1000, 1000)}
    after = before.selectExpr("a + 5 AS a", "b", "1 AS c")
    moved = {r.column_name: r.drift for r in drift.snapshot_drift(before, after, ["a", "b", "c"]).collect()}
    shifted = drift.snapshot_drift(before.selectExpr("a + 9 AS a"), after.selectExpr("a + 9 AS a"), ["a"]).collect()[0].drift
    assert moved["a"] == shifted > 0 and moved["b"] == 0.0 and moved["c"] > 10
    assert [tuple(r) for r in drift.snapshot_drift(before.limit(0), before.limit(0), ["a"]).collect()] == [("a", 0.0, 0, 0)]


def test_running_totals_of_groups_spread_over_tasks(spark):
    stats = spark.range(5000).selectExpr("if(id % 10 < 9, 'large', 'small') AS g", "id AS v", "1L AS n")
    ran = ranking.grouped_running_totals(stats.repartition(8), ["g"], "v", ["n"])
    for g, size in (("large", 4500), ("small", 500)):
        rows = ran.where(f"g = '{g}'").sort("v").collect()
        assert [r.cum_n for r in rows] == list(range(1, size + 1)) and {r.total_n for r in rows} == {size}
