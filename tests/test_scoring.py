"""Boundary cases of the scoring rules on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import prospects_df
from leadspark.operators import leads as L
from leadspark.operators import portfolio as P
from leadspark.operators import scoring as S


def _capacity(spark, overrides):
    df = S.capacity_score(prospects_df(spark, overrides))
    return [r.capacity_raw for r in df.orderBy("customer_id").collect()]


def test_capacity_needs_income(spark):
    got = _capacity(spark, [{}, {"other_income_credits": 50_000},
                            {"employment_type": "Self-employed", "salary_credits": 50_000},
                            {"salary_credits": 1}])
    assert got[:3] == [0.0, 0.0, 0.0]
    assert got[3] > 0


@pytest.mark.parametrize("groceries,shopping,expected", [
    (40_000, 20_000, 100.0), (41_000, 20_000, 97.875), (60_000, 40_000, 15.0),
    (500_000, 500_000, 0.0), (0, 0, 100.0)])
def test_capacity_from_retained_income(spark, groceries, shopping, expected):
    (got,) = _capacity(spark, [{"salary_credits": 100_000, "pct_income_spent_within_3_days": 0.0,
                                "upi_groceries": groceries, "upi_shopping": shopping}])
    assert got == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize("pct,days,expected", [(0.0, 20, 100.0), (1.0, 0, 0.0), (0.0, 28, 100.0),
                                               (0.70, 5, 28.0)])
def test_discipline(spark, pct, days, expected):
    df = S.discipline_score(prospects_df(spark, [{"pct_income_spent_within_3_days": pct,
                                                  "days_to_balance_depletion": days}]))
    assert df.first().discipline_raw == pytest.approx(expected)


def test_discipline_defaults_for_nulls(spark):
    df = S.discipline_score(prospects_df(spark, [{"pct_income_spent_within_3_days": None,
                                                  "days_to_balance_depletion": None}]))
    assert df.first().discipline_raw == pytest.approx(0.6 * 85 + 0.4 * 100)


def test_confidence_levels(spark):
    none = {"salary_credits": 0, "credit_bureau_available": 0, "months_of_data_available": 1,
            "account_tenure_years": 0}
    steps = [dict(none),
             dict(none, salary_credits=10_000),
             dict(none, salary_credits=10_000, upi_groceries=100),
             dict(none, salary_credits=10_000, upi_groceries=100, credit_bureau_available=1),
             dict(none, salary_credits=10_000, upi_groceries=100, credit_bureau_available=1,
                  months_of_data_available=4),
             dict(none, salary_credits=10_000, upi_groceries=100, credit_bureau_available=1,
                  months_of_data_available=4, account_tenure_years=1)]
    rows = S.data_confidence(prospects_df(spark, steps)).orderBy("customer_id").collect()
    assert [r.confidence_level for r in rows] == ["Low", "Low", "Medium", "Medium", "High", "High"]
    assert rows[4].data_completeness_score == 80.0


def test_propensity_cap(spark):
    flags = ["salary_hike_detected", "new_rent_payment", "education_spend_increase",
             "medical_expenses_spike", "marriage_indicators", "investment_maturity",
             "vehicle_insurance_lapse"]
    rows = S.propensity_score(prospects_df(spark, [
        {f: 1 for f in flags}, {"salary_hike_detected": 1, "marriage_indicators": 1},
        {"salary_hike_detected": None}])).orderBy("customer_id").collect()
    assert [r.propensity_score for r in rows] == [100, 55, 0]
    assert [r.event_count for r in rows] == [7, 2, 0]


def test_tier_bounds(spark):
    df = spark.createDataFrame([(v,) for v in (100.0, 75.0, 74.9, 50.0, 49.9, 0.0)], "c double")
    got = [r.t for r in df.select(S.tier_col(F.col("c")).alias("t")).collect()]
    assert got == ["Hot", "Hot", "Warm", "Warm", "Cold", "Cold"]


def _scored_four(spark):
    df = spark.createDataFrame(
        [("a", 100.0, 100.0, 50, 0), ("b", 62.5, 97.875, 0, 0), ("c", 62.5, 15.0, 100, 0),
         ("d", 25.0, 0.0, 0, 0)],
        "customer_id string, intent_raw double, capacity_raw double, propensity_score int, "
        "loan_amount_taken bigint")
    df = S.lead_tier(S.composite_score(df))
    return df.withColumn("composite_score", F.rint(F.col("composite_raw") * 10) / 10) \
        .withColumn("actually_took_loan", F.lit(0))


def test_composite_and_tier(spark):
    rows = {r.customer_id: r for r in _scored_four(spark).collect()}
    assert [(rows[k].composite_score, rows[k].rag_status) for k in "abcd"] == [
        (87.5, "Hot"), (59.3, "Warm"), (55.2, "Warm"), (10.0, "Cold")]


def test_tier_is_decided_before_rounding(spark):
    df = spark.createDataFrame([("x", 74.96)], "customer_id string, composite_raw double")
    row = S.lead_tier(df).withColumn("s", F.rint(F.col("composite_raw") * 10) / 10).first()
    assert (row.s, row.rag_status) == (75.0, "Warm")


def test_dashboard_and_funnel(spark):
    df = _scored_four(spark)
    k = P.dashboard_kpis(df).first()
    assert (k.total_prospects, k.hot_leads, k.warm_leads, k.cold_leads) == (4, 1, 2, 1)
    assert (k.book_value_cr, k.predicted_conversion_rate, k.avg_lead_score) == (0.25, 13.8, 53.0)
    funnel = [r.customers for r in P.conversion_funnel(df).orderBy("stage_no").collect()]
    assert funnel == [4, 3, 2, 1]


def test_empty_population_gives_zero_rates(spark):
    df = _scored_four(spark).where(F.lit(False))
    s = P.conversion_summary(df).first()
    assert (s.actual_conversion_rate, s.predicted_conversion_rate, s.improvement_multiplier) == (
        0.0, 0.0, 0.0)
    tiers = {r.rag_status: r.lead_count for r in P.tier_distribution(df).collect()}
    assert tiers == {"Hot": 0, "Warm": 0, "Cold": 0}


def test_intent_percentile_averages_ties(spark):
    df = spark.createDataFrame([("a", 0.1), ("b", 0.2), ("c", 0.2), ("d", 0.9)],
                               "customer_id string, p double")
    from leadspark.operators import ranking
    out = ranking.with_average_rank(df, "p").select("customer_id",
                                                    ranking.percentile_col().alias("pct"))
    got = {r.customer_id: r.pct for r in out.collect()}
    assert got == {"a": 25.0, "b": 62.5, "c": 62.5, "d": 100.0}


def test_default_offer_and_profile(spark):
    base = prospects_df(spark, [{"products_viewed": "Home Loan", "loan_amount_taken": 0},
                                {"products_viewed": "None", "loan_amount_taken": 250_000}])
    scored = L.score_leads(base, F.lit(1.0))
    rows = L.default_offer(scored).orderBy("customer_id").collect()
    assert [(r.product, r.estimated_amount) for r in rows] == [
        ("Home Loan", 500_000), ("Personal Loan", 250_000)]
    assert all(r.confidence.endswith("%") for r in rows)
    prof = L.lead_profile(scored).first()
    assert prof.recommendation.product == "Home Loan"
    assert prof.life_events == []
