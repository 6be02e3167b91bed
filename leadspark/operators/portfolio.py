"""Portfolio figures over the scored table.

Each figure is one global aggregate: every task combines its rows map-side
and a single final task merges one small partial row per task, so the work
grows with the data while the final step stays constant in size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import round_exact, round_scaled
from ..policy import DEFAULT_POLICY, TIERS, ScoringPolicy


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def tier_counts(df: DataFrame) -> DataFrame:
    """One row: ``n``, ``hot``, ``warm``, ``cold`` and the Hot and Warm loan
    amount sum ``hw_amount`` (0 when there is none)."""
    tier = F.col("rag_status")
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        _count_if(tier == "Hot").alias("hot"),
        _count_if(tier == "Warm").alias("warm"),
        _count_if(tier == "Cold").alias("cold"),
        F.coalesce(F.sum(F.when(tier.isin("Hot", "Warm"), F.col("loan_amount_taken"))),
                   F.lit(0)).cast("long").alias("hw_amount"),
        F.count_if(F.col("composite_score") > 20).cast("long").alias("qualified"),
        F.coalesce(F.sum(F.rint(F.col("composite_score") * 10).cast("long")),
                   F.lit(0)).cast("long").alias("score_tenths"),
        F.coalesce(F.sum(F.when(F.col("actually_took_loan") == 1, 1).otherwise(0)),
                   F.lit(0)).cast("long").alias("converted"),
    )


def tier_distribution(df: DataFrame) -> DataFrame:
    """Leads per tier; all three tiers are always present."""
    counts = tier_counts(df)
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("rag_status"), F.col(t.lower()).alias("lead_count"))
        for t in TIERS])).alias("r"))
    return stacked.select("r.rag_status", "r.lead_count")


def _book_value(policy: ScoringPolicy) -> Column:
    fallback = (F.lit(policy.hot_fallback_amount) * F.col("hot")
                + F.lit(policy.warm_fallback_amount) * F.col("warm"))
    return F.when(F.col("hw_amount") == 0, fallback).otherwise(F.col("hw_amount")).cast("long")


def lead_book_value(df: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Hot and Warm loan value in crore, with a per-lead fallback when the
    book holds no loan amounts."""
    counts = tier_counts(df)
    return counts.select(
        _book_value(policy).alias("book_value"),
        round_scaled(_book_value(policy).cast("double") / F.lit(1e7), 2).alias("book_value_cr"),
        F.when(F.col("hw_amount") == 0, F.lit("fallback")).otherwise(F.lit("amounts"))
        .alias("basis"))


def _predicted_count(policy: ScoringPolicy) -> Column:
    return (F.col("hot").cast("double") * F.lit(policy.hot_conversion)
            + F.col("warm").cast("double") * F.lit(policy.warm_conversion))


def _rate(count: Column) -> Column:
    """``count / n * 100``, 0 for an empty population."""
    return F.coalesce(F.try_divide(count, F.col("n").cast("double")) * F.lit(100.0),
                      F.lit(0.0))


def predicted_conversion(df: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    counts = tier_counts(df)
    return counts.select(_predicted_count(policy).alias("predicted_count"),
                         _rate(_predicted_count(policy)).alias("predicted_rate"))


def dashboard_kpis(df: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """One-row summary: tiers, book value, predicted conversion, mean score.

    The mean of the one-decimal composite is taken over whole tenths, so the
    order in which tasks add up cannot change it.
    """
    counts = tier_counts(df)
    mean_tenths = F.try_divide(F.col("score_tenths").cast("double"), F.col("n").cast("double"))
    return counts.select(
        F.col("n").alias("total_prospects"),
        F.col("hot").alias("hot_leads"), F.col("warm").alias("warm_leads"),
        F.col("cold").alias("cold_leads"),
        round_scaled(_book_value(policy).cast("double") / F.lit(1e7), 2).alias("book_value_cr"),
        round_exact(_rate(_predicted_count(policy)), 1).alias("predicted_conversion_rate"),
        F.when(F.col("n") == 0, F.lit(0.0))
        .otherwise(round_scaled(mean_tenths, 0) / F.lit(10.0)).alias("avg_lead_score"))


def conversion_funnel(df: DataFrame) -> DataFrame:
    """Four funnel stages in order; Warm excludes Hot."""
    counts = tier_counts(df)
    stages = [(1, "Total Customers", "n"), (2, "Qualified", "qualified"),
              (3, "Warm Leads", "warm"), (4, "Hot Leads", "hot")]
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).cast("int").alias("stage_no"), F.lit(name).alias("stage"),
                 F.col(c).alias("customers")) for i, name, c in stages])).alias("s"))
    return stacked.select("s.stage_no", "s.stage", "s.customers")


def conversion_summary(df: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Actual against predicted conversion, with the lift over a baseline."""
    counts = tier_counts(df)
    baseline = policy.baseline_conversion_pct
    predicted_rate = round_exact(_rate(_predicted_count(policy)), 2)
    return counts.select(
        F.lit(float(baseline)).alias("baseline_conversion_rate"),
        round_exact(_rate(F.col("converted").cast("double")), 2).alias("actual_conversion_rate"),
        predicted_rate.alias("predicted_conversion_rate"),
        F.col("converted").alias("actual_converted_count"),
        F.rint(_predicted_count(policy)).cast("long").alias("predicted_converted_count"),
        (round_exact(predicted_rate / F.lit(float(baseline)), 1) if baseline else F.lit(0.0))
        .alias("improvement_multiplier"))


def conversion_by_product(df: DataFrame) -> DataFrame:
    """Converted and total customers per viewed product (not the product
    taken); the text ``None`` and null are left out."""
    viewed = F.col("products_viewed")
    return (df.where(viewed.isNotNull() & (viewed != "None"))
              .groupBy(viewed.alias("loan_type"))
              .agg(F.coalesce(F.sum("actually_took_loan"), F.lit(0)).cast("long").alias("converted"),
                   F.count(F.lit(1)).cast("long").alias("total")))


def page_count(df: DataFrame, limit: int = 25) -> DataFrame:
    """Matching leads and pages of ``limit`` rows (at least one page)."""
    total = df.agg(F.count(F.lit(1)).cast("long").alias("total"))
    return total.select("total", F.greatest(F.lit(1), F.ceil(F.col("total") / F.lit(limit)))
                        .cast("long").alias("pages"))


def product_demand_split(df: DataFrame) -> DataFrame:
    """Share of viewers per viewed product, ``100 * viewers / total``. The
    grand total is a one-row aggregate of the per-product counts."""
    viewed = F.col("products_viewed")
    per = (df.where(viewed.isNotNull() & (viewed != "None"))
             .groupBy(viewed.alias("product")).agg(F.count(F.lit(1)).cast("long").alias("viewers")))
    total = per.agg(F.sum("viewers").alias("_total"))
    return per.crossJoin(F.broadcast(total)).select(
        "product", "viewers",
        (F.lit(100.0) * F.col("viewers").cast("double") / F.col("_total").cast("double"))
        .alias("share_pct"))


def lead_trend(spark: SparkSession, df: DataFrame, days: int = 30) -> DataFrame:
    """Leads per day since last visit, zero-filled over ``days`` days."""
    per_day = (df.where(F.col("last_visit_days_ago").between(1, days))
                 .groupBy(F.col("last_visit_days_ago").cast("int").alias("day_ago"))
                 .agg(F.count(F.lit(1)).cast("long").alias("leads"),
                      _count_if(F.col("rag_status") == "Hot").alias("hot_leads")))
    calendar = spark.range(1, days + 1).select(F.col("id").cast("int").alias("day_ago"))
    return (calendar.join(F.broadcast(per_day), "day_ago", "left")
            .select("day_ago", F.coalesce("leads", F.lit(0)).cast("long").alias("leads"),
                    F.coalesce("hot_leads", F.lit(0)).cast("long").alias("hot_leads")))


# ---------------------------------------------------------------- two extracts


def tier_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers of two scored extracts whose tier changed, with the tier and
    score of each and whether the lead went ``up`` or ``down``."""
    def named(df: DataFrame, when: str) -> DataFrame:
        return df.select("customer_id", F.col("rag_status").alias(f"tier_{when}"),
                         F.col("composite_score").alias(f"composite_{when}"))

    best_first = F.array(*map(F.lit, TIERS))
    better = F.array_position(best_first, F.col("tier_after")) < F.array_position(best_first, F.col("tier_before"))
    return (named(before, "before").join(named(after, "after"), "customer_id")
            .where("tier_before != tier_after")
            .select("customer_id", "tier_before", "tier_after", "composite_before", "composite_after",
                    F.when(better, "up").otherwise("down").alias("direction")))


def tier_backtest(scored: DataFrame, later: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Assumed against actual conversion of each tier.

    Counts customers of ``scored`` without a loan who are in ``later`` too
    (one row per customer in both), and those with a loan there. Tiers
    without such leads have zeros.
    """
    outcome = later.select("customer_id", F.col("actually_took_loan").alias("took_loan"))
    counts = (scored.where("actually_took_loan = 0").select("customer_id", "rag_status")
              .join(outcome, "customer_id").groupBy("rag_status")
              .agg(F.count(F.lit(1)).alias("leads"), F.count_if(F.col("took_loan") == 1).alias("converted")))
    assumed = (100 * policy.hot_conversion, 100 * policy.warm_conversion, 0.0)
    tiers = scored.sparkSession.createDataFrame(list(zip(TIERS, assumed)), "rag_status string, assumed_rate double")
    return (tiers.join(counts, "rag_status", "left").na.fill(0, ["leads", "converted"])
            .select("rag_status", "leads", "converted",
                    F.when(F.col("leads") > 0, 100 * F.col("converted") / F.nullif("leads", F.lit(0)))
                    .otherwise(0.0).alias("actual_rate"),
                    "assumed_rate", (F.col("leads") * F.col("assumed_rate") / 100).alias("expected")))
