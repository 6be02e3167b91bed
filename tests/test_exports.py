"""The nested lead record and the scored export, checked for shape and for
agreement with the jobs they are built from."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from leadspark.plans import leads


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_lead_profile_sections(spark, base):
    prof = leads.lead_profile_job(spark, base)
    sections = ["profile", "scores", "behavior", "life_events", "cash_flow_segmentation",
                "spend_discipline", "data_quality", "recommendation"]
    assert prof.columns == ["customer_id"] + sections
    assert prof.count() == prof.select("customer_id").distinct().count() == \
        leads.customers(spark, base).count()
    scored = leads.score_leads_job(spark, base)
    offer = leads.default_offer_job(spark, base)
    joined = prof.join(scored, "customer_id").join(offer, "customer_id")
    bad = joined.where(
        (F.col("scores.composite") != F.col("composite_score"))
        | (F.col("scores.rag_status") != F.col("rag_status"))
        | (F.col("cash_flow_segmentation.need_ratio") != F.col("need_ratio"))
        | (F.col("data_quality.confidence_level") != F.col("confidence_level"))
        | (F.col("recommendation.product") != F.col("product"))
        | (F.col("recommendation.confidence") != F.col("confidence")))
    assert bad.count() == 0
    events = leads.life_events_job(spark, base).groupBy("customer_id").count()
    sizes = prof.select("customer_id", F.size("life_events").alias("n")).join(
        events, "customer_id", "left").where(F.col("n") != F.coalesce(F.col("count"), F.lit(0)))
    assert sizes.count() == 0
