"""Laws the jobs promise, checked on the sf0.01 tables and on made-up rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from leadspark.operators import leads as L
from leadspark.plans import leads, models


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_ranks_sum_and_tiers_cover_everyone(spark, base):
    ranks = leads.intent_percentile_job(spark, base)
    n = ranks.count()
    assert ranks.agg(F.sum("avg_rank")).first()[0] == n * (n + 1) / 2
    tiers = leads.tier_distribution_job(spark, base)
    assert tiers.agg(F.sum("lead_count")).first()[0] == n
    assert tiers.count() == 3


def test_approx_percentile_within_half_a_point(spark, base):
    exact = leads.intent_percentile_job(spark, base).select("customer_id", F.col("percentile").alias("e"))
    approx = models.approx_intent_percentile_job(spark, base)
    both = approx.join(exact, "customer_id")
    assert both.count() == exact.count()
    assert both.agg(F.max(F.abs(F.col("percentile") - F.col("e")))).first()[0] <= 0.5
    ordered = [r.percentile for r in approx.orderBy("signal", "percentile").collect()]
    assert ordered == sorted(ordered)


def test_approx_auc_within_bound(spark, base):
    exact = models.roc_auc_job(spark, base).first()
    approx = models.approx_roc_auc_job(spark, base).first()
    assert abs(exact.auc - approx.auc) <= 0.005
    assert (exact.positives, exact.negatives) == (approx.positives, approx.negatives)


def test_pages_are_disjoint_and_complete(spark, base):
    scored = leads.scored_leads(spark, base)
    warm = L.lead_list(L.filter_leads(scored, "warm"))
    total = warm.count()
    seen = []
    for page in range(1, total // 25 + 2):
        seen += [r.customer_id for r in L.page_leads(warm, "composite_score", page, 25).collect()]
    assert len(seen) == len(set(seen)) == total


def test_demand_shares_sum_to_100(spark, base):
    total = leads.product_demand_split_job(spark, base).agg(F.sum("share_pct")).first()[0]
    assert total == pytest.approx(100.0)


def test_contact_status_laws(spark):
    # Made-up population large enough for the shares to settle.
    df = spark.range(40000).select(
        F.format_string("CUST%09d", F.col("id")).alias("customer_id"),
        F.element_at(F.array(F.lit("Hot"), F.lit("Warm"), F.lit("Cold")),
                     (F.col("id") % 3 + 1).cast("int")).alias("rag_status"))
    out = L.contact_status(df).cache()
    shares = {(r.rag_status, r.contact_status): r["count"]
              for r in out.groupBy("rag_status", "contact_status").count().collect()}
    hot = sum(v for (t, _), v in shares.items() if t == "Hot")
    warm = sum(v for (t, _), v in shares.items() if t == "Warm")
    assert abs(shares[("Hot", "Scheduled")] / hot - 0.35) <= 0.05
    assert abs(shares[("Hot", "Contacted")] / hot - 0.20) <= 0.05
    assert abs(shares[("Warm", "Contacted")] / warm - 0.25) <= 0.05
    assert ("Warm", "Scheduled") not in shares
    assert {s for (t, s) in shares if t == "Cold"} == {"Pending"}
    again = L.contact_status(df.repartition(7))
    assert out.exceptAll(again).count() == 0


def test_stratified_split_on_tables(spark, base):
    out = models.stratified_split_job(spark, base)
    n = out.count()
    assert n == leads.customers(spark, base).count()
    for label in (0, 1):
        part = out.where(F.col("label") == label)
        assert part.where(F.col("split") == "test").count() == round(0.25 * part.count())


def test_results_do_not_depend_on_partitioning(spark, base, monkeypatch):
    from leadspark.operators import ledger as G
    from leadspark.operators import ranking
    from leadspark.operators.prospects import intent_signal
    from leadspark.sources import tables
    people = leads.customers(spark, base)
    a = L.score_leads(people.repartition(3), intent_signal()).drop("intent_value")
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 5)
    b = L.score_leads(people.repartition(11, "city"), intent_signal()).drop("intent_value")
    assert sorted(a.collect()) == sorted(b.collect())
    txns = tables.upi_txns(spark, base)
    s1 = G.monthly_spend_series(txns.repartition(2))
    s2 = G.monthly_spend_series(txns.repartition(13, "category"))
    assert sorted(s1.collect()) == sorted(s2.collect())
