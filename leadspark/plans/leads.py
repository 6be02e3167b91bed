"""Jobs over the prospect snapshot: scoring, lead views and portfolio figures.

Every job takes the session and the folder holding the tables, reads what it
needs, and returns a DataFrame; jobs that must leave a table behind write it
under the session's shared output folder first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import leads as L
from ..operators import ranking
from ..operators import portfolio as P
from ..operators import scoring as S
from ..operators.prospects import (apply_scoring_defaults, distinct_customers,
                                   intent_signal)
from ..policy import DEFAULT_POLICY, ScoringPolicy
from ..session import run_dir
from . import materialize as M
from ..sources import tables
from ..sources.schemas import PROSPECTS
from ..sources.tables import write_table


def customers(spark: SparkSession, base: str, *columns: str | Column) -> DataFrame:
    """The prospect snapshot, one row per customer: all columns, or the id and
    the named ones. Only the columns asked for are shuffled to find copies."""
    rows = tables.prospects(spark, base)
    return distinct_customers(rows.select("customer_id", *columns) if columns else rows)


def customer_ids(spark: SparkSession, base: str) -> DataFrame:
    """The ids of all customers."""
    return distinct_customers(tables.prospects(spark, base).select("customer_id"))


def prospect_rows(spark: SparkSession, base: str) -> DataFrame:
    """The prospect snapshot as delivered, copies included. Row-local jobs
    read this and remove copies from their output."""
    return tables.prospects(spark, base)


def compute_scored_leads(spark: SparkSession, base: str,
                         policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every customer scored, with the behavioural signal standing in for a
    model probability. Ranks are counted from the signal alone, so that whole
    rows are shuffled once, to remove copies."""
    signals = customers(spark, base, intent_signal().alias("intent_value"))
    return L.score_leads(customers(spark, base), intent_signal(), policy, among=signals)


def scored_leads(spark: SparkSession, base: str) -> DataFrame:
    """The scored table for the current prospect snapshot: read from its
    written copy (partitioned by tier), scoring first if there is none."""
    return M.reuse_or_build(spark, base, "scored_leads", ["prospects"],
                            lambda: compute_scored_leads(spark, base), ["rag_status"])


#: Size of the snapshot for each part of the table that lookups read.
LOOKUP_PART_BYTES = 1 << 30
LOOKUP_MAX_PARTS = 4096
#: Requested ids up to which they are looked up as a filter, not by a join.
LOOKUP_FILTER_MAX = 1000


def leads_by_id(spark: SparkSession, base: str, part_bytes: int = LOOKUP_PART_BYTES) -> tuple[DataFrame, int]:
    """Name, tier and score of every customer in a table stored by id, with
    Bloom filters on the id, and the number of its parts."""
    parts = min(LOOKUP_MAX_PARTS, 1 + M.input_bytes(spark, base, "prospects") // part_bytes)
    table = M.reuse_or_build(
        spark, base, f"leads_by_id_{parts}", ["prospects"],
        lambda: L.stored_by_id(scored_leads(spark, base).select("customer_id", "name", "rag_status", "composite_score"), parts),
        ["id_part"], {"parquet.bloom.filter.enabled#customer_id": "true"})
    return table, parts


def later_customers(spark: SparkSession, base: str, *columns: str | Column) -> DataFrame:
    """The later extract of the snapshot, like :func:`customers`."""
    rows = tables.read_prospects(spark, tables.table_path(base, "prospects_later"))
    return distinct_customers(rows.select("customer_id", *columns) if columns else rows)


def tier_migration_job(spark: SparkSession, base: str) -> DataFrame:
    """Leads whose tier differs between the two extracts, each scored among its
    own customers, so that movers can be called first."""
    later = M.reuse_or_build(spark, base, "scored_leads_later", ["prospects_later"],
                             lambda: L.score_leads(later_customers(spark, base), intent_signal(), among=later_customers(
                                 spark, base, intent_signal().alias("intent_value"))), ["rag_status"])
    return P.tier_migration(scored_leads(spark, base), later)


def tier_backtest_job(spark: SparkSession, base: str) -> DataFrame:
    """The conversion rates assumed for each tier against the loans that the
    later extract shows."""
    return P.tier_backtest(scored_leads(spark, base), later_customers(spark, base, "actually_took_loan"))


# ---------------------------------------------------------------- scoring

def score_leads_job(spark: SparkSession, base: str) -> DataFrame:
    """Score every prospect, write the scored table partitioned by tier, and
    return the twelve scores per customer. Each version of the snapshot has a
    table of its own, which later runs and the lead views read."""
    return scored_leads(spark, base).select("customer_id", *L.SCORE_COLUMNS)


def ingest_prospects_job(spark: SparkSession, base: str) -> DataFrame:
    """Check the snapshot's schema, drop repeated rows, apply the scoring
    defaults and write the clean snapshot; the count of dropped rows is
    written beside it."""
    raw = tables.prospects(spark, base)  # raises before any write on a bad schema
    clean = apply_scoring_defaults(distinct_customers(raw))
    path = run_dir(spark, "prospects_clean")
    write_table(clean, path)
    written = spark.read.parquet(path)
    stats = raw.agg(F.count(F.lit(1)).alias("rows_read")).crossJoin(
        written.agg(F.count(F.lit(1)).alias("rows_kept")))
    write_table(stats.withColumn("repeated_rows_dropped", F.col("rows_read") - F.col("rows_kept")),
                run_dir(spark, "prospects_clean_stats"), fmt="json")
    return written.select(*PROSPECTS.fieldNames())


def monthly_income_job(spark: SparkSession, base: str) -> DataFrame:
    """Monthly income per prospect: salary credits for salaried customers, other credits otherwise."""
    return S.monthly_income(prospect_rows(spark, base)).select(
        "customer_id", "monthly_income", "income_type").distinct()


def cash_flow_segments_job(spark: SparkSession, base: str) -> DataFrame:
    """Needs, wants and retained income per prospect, with the four clipped ratios."""
    return S.cash_flow_segments(prospect_rows(spark, base)).select(
        "customer_id", "monthly_income_estimate", "need_amount", "want_amount",
        "retained_amount", "need_ratio", "want_ratio", "retained_income_ratio",
        "active_savings_ratio").distinct()


def discipline_score_job(spark: SparkSession, base: str) -> DataFrame:
    """How slowly each prospect spends income after it is credited, 0-100."""
    return S.discipline_score(prospect_rows(spark, base)).select(
        "customer_id", "discipline_raw", "discipline_score").distinct()


def data_confidence_job(spark: SparkSession, base: str) -> DataFrame:
    """Which of five data sources each prospect has, and the confidence grade."""
    return S.data_confidence(prospect_rows(spark, base)).select(
        "customer_id", "has_income", "has_spend", "has_bureau", "has_history", "has_tenure",
        "data_completeness_score", "confidence_level").distinct()


def capacity_score_job(spark: SparkSession, base: str) -> DataFrame:
    """Repayment capacity per prospect from retained income and spending discipline."""
    return S.capacity_score(prospect_rows(spark, base)).select(
        "customer_id", "capacity_raw", "capacity_score").distinct()


def propensity_score_job(spark: SparkSession, base: str) -> DataFrame:
    """Life-event propensity per prospect: points for flagged events, capped at 100."""
    return S.propensity_score(prospect_rows(spark, base)).select(
        "customer_id", "propensity_score", "event_count").distinct()


def intent_percentile_job(spark: SparkSession, base: str) -> DataFrame:
    """Population percentile of the behavioural intent signal, ties sharing their average rank."""
    df = prospect_rows(spark, base).select("customer_id", intent_signal().alias("signal")).distinct()
    ranked = ranking.with_average_rank(df, "signal")
    return ranked.select("customer_id", "signal", "avg_rank",
                         ranking.percentile_col().alias("percentile"))


def low_discipline_flag_job(spark: SparkSession, base: str) -> DataFrame:
    """Recomputed red flag for income spent at once, compared with the stored flag."""
    return S.low_discipline_flag(prospect_rows(spark, base)).select(
        "customer_id", "flag", "stored_flag", "mismatch").distinct()


def spend_velocity_estimate_job(spark: SparkSession, base: str) -> DataFrame:
    """Spend-timing signals estimated from discretionary spend."""
    return S.spend_velocity_estimate(prospect_rows(spark, base)).select(
        "customer_id", "est_pct", "est_days").distinct()


def conversion_prior_job(spark: SparkSession, base: str) -> DataFrame:
    """Rule-based conversion probability per prospect."""
    return S.conversion_prior(prospect_rows(spark, base)).select("customer_id", "prior").distinct()


def normalize_employer_job(spark: SparkSession, base: str) -> DataFrame:
    """Employer names after the naming rule for government, self-employed and gig workers."""
    return S.normalize_employer(prospect_rows(spark, base)).select(
        "customer_id", "employer", "changed").distinct()


# ---------------------------------------------------------------- lead views

def lead_page_job(spark: SparkSession, base: str, status: str = "Hot", loan_type: str = "",
                  city: str = "", sort: str = "composite_score", page: int = 1,
                  limit: int = 25) -> DataFrame:
    """Which leads to call first: one page of the filtered, sorted list."""
    filtered = L.filter_leads(scored_leads(spark, base), status, loan_type, city)
    paged = L.page_leads(L.lead_list(filtered), sort, page, limit)
    return paged.select("position", "customer_id", "name", "city", "composite_score",
                        "intent_score", "capacity_score", "propensity_score", "rag_status",
                        "recommended_product", "estimated_amount", "status")


def filter_leads_job(spark: SparkSession, base: str, status: str = "warm",
                     loan_type: str = "home loan", city: str = "pune") -> DataFrame:
    """Scored leads matching a tier, viewed product and city (case-insensitive)."""
    filtered = L.filter_leads(scored_leads(spark, base), status, loan_type, city)
    return filtered.select("customer_id", "rag_status", "products_viewed", "city",
                           "composite_score")


def lookup_lead_job(spark: SparkSession, base: str,
                    ids: tuple[str, ...] = ("CUST000000001", "CUST000000005",
                                            "cust000000005", "CUST999999999")) -> DataFrame:
    """Scored leads for a batch of requested ids, with the ids that are not found."""
    requested = spark.createDataFrame([(i,) for i in ids], "requested_id string")
    leads, parts = leads_by_id(spark, base)
    if len(ids) <= LOOKUP_FILTER_MAX:
        leads = L.with_ids(leads, ids, parts)
    found = L.lookup_leads(leads, requested)
    return found.select("requested_id", "found", "name", "rag_status", "composite_score")


def default_offer_job(spark: SparkSession, base: str) -> DataFrame:
    """Default product, amount and confidence shown for each lead."""
    return L.default_offer(scored_leads(spark, base)).select(
        "customer_id", "product", "estimated_amount", "confidence")


def lead_profile_job(spark: SparkSession, base: str) -> DataFrame:
    """Nested lead record per customer for the lead detail view."""
    return L.lead_profile(scored_leads(spark, base))


def life_events_job(spark: SparkSession, base: str) -> DataFrame:
    """Listed life events per prospect in display order."""
    return L.life_events(prospect_rows(spark, base)).distinct()


def income_analysis_job(spark: SparkSession, base: str) -> DataFrame:
    """Income, expense breakdown, disposable income and FOIR per prospect."""
    return L.income_analysis(prospect_rows(spark, base)).select(
        "customer_id", "estimated_monthly_income", "income_type", "needs", "wants",
        "investments", "emis", "disposable_income", "foir").distinct()


def assign_contact_status_job(spark: SparkSession, base: str) -> DataFrame:
    """Seeded contact status per lead by tier."""
    return L.contact_status(scored_leads(spark, base)).select(
        "customer_id", "rag_status", "contact_status")


def best_contact_time_job(spark: SparkSession, base: str) -> DataFrame:
    """Best time to call each prospect by occupation."""
    return L.best_contact_time(prospect_rows(spark, base)).select(
        "customer_id", "occupation", "best_contact_time").distinct()


def top_hot_leads_job(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The best Hot leads for the dashboard's priority list."""
    return L.top_hot_leads(scored_leads(spark, base), k)


def spending_ranking_job(spark: SparkSession, base: str) -> DataFrame:
    """Six spend categories per prospect ranked by amount."""
    return L.spending_ranking(prospect_rows(spark, base)).distinct()


# ---------------------------------------------------------------- portfolio

def tier_distribution_job(spark: SparkSession, base: str) -> DataFrame:
    """Leads per tier, all three tiers present."""
    return P.tier_distribution(scored_leads(spark, base))


def lead_book_value_job(spark: SparkSession, base: str) -> DataFrame:
    """Hot and Warm lead book value in crore."""
    return P.lead_book_value(scored_leads(spark, base))


def predicted_conversion_job(spark: SparkSession, base: str) -> DataFrame:
    """Expected conversions and rate from assumed tier rates."""
    return P.predicted_conversion(scored_leads(spark, base))


def dashboard_kpis_job(spark: SparkSession, base: str) -> DataFrame:
    """One-row portfolio summary for the dashboard."""
    return P.dashboard_kpis(scored_leads(spark, base))


def conversion_funnel_job(spark: SparkSession, base: str) -> DataFrame:
    """Four-stage funnel: all, qualified, Warm and Hot leads."""
    return P.conversion_funnel(scored_leads(spark, base))


def conversion_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Actual against predicted conversion, with the lift over the baseline."""
    return P.conversion_summary(scored_leads(spark, base))


def conversion_by_product_job(spark: SparkSession, base: str) -> DataFrame:
    """Converted and total customers per viewed product."""
    return P.conversion_by_product(customers(spark, base, "products_viewed", "actually_took_loan"))


def page_count_job(spark: SparkSession, base: str, status: str = "hot", loan_type: str = "",
                   city: str = "", limit: int = 25) -> DataFrame:
    """Matching leads and pages for a lead-list filter."""
    return P.page_count(L.filter_leads(scored_leads(spark, base), status, loan_type, city), limit)


def product_demand_split_job(spark: SparkSession, base: str) -> DataFrame:
    """Share of prospects that viewed each product."""
    return P.product_demand_split(customers(spark, base, "products_viewed"))


def lead_trend_job(spark: SparkSession, base: str) -> DataFrame:
    """Leads by days since last visit over 30 days, zero-filled."""
    return P.lead_trend(spark, scored_leads(spark, base))


# ---------------------------------------------------------------- DuckDB statements
# DuckDB SQL over the tables registered as views, stating what the jobs
# above return. Tests compare each job with its statement. Rounding: the
# array-library rule is ``round_even(x * 10^d, 0) / 10^d``; correctly
# rounding the exact binary value is ``printf('%.<d>f', x)::DOUBLE``.

ROW_SCORES_CTE = """
p AS (SELECT DISTINCT * FROM prospects),
b AS (
  SELECT *,
    CASE WHEN employment_type = 'Salaried' THEN salary_credits ELSE other_income_credits END AS inc,
    (coalesce(upi_groceries,0) + coalesce(upi_utility_bills,0) + coalesce(upi_rent,0)
      + coalesce(upi_medical,0) + coalesce(upi_fuel,0) + coalesce(upi_education,0)
      + coalesce(upi_emi_payments,0) + coalesce(upi_loan_repayments,0)
      + coalesce(total_emi_burden,0))::DOUBLE AS need_amt,
    (coalesce(upi_food_dining,0) + coalesce(upi_shopping,0) + coalesce(upi_subscription_services,0)
      + coalesce(upi_travel,0) + coalesce(upi_entertainment,0))::DOUBLE AS want_amt,
    (coalesce(upi_investments_sip,0) + coalesce(upi_insurance_premium,0))::DOUBLE AS inv_amt,
    (coalesce(upi_groceries,0) + coalesce(upi_utility_bills,0) + coalesce(upi_rent,0)
      + coalesce(upi_medical,0) + coalesce(upi_fuel,0) + coalesce(upi_education,0)
      + coalesce(upi_food_dining,0) + coalesce(upi_shopping,0)
      + coalesce(upi_subscription_services,0) + coalesce(upi_travel,0)) AS nw_amt,
    coalesce(pct_income_spent_within_3_days, 0.15::DOUBLE) AS pct,
    coalesce(days_to_balance_depletion, 20)::DOUBLE AS days
  FROM p),
c AS (
  SELECT *, coalesce(inc > 0, false) AS has_inc, inc::DOUBLE AS incd,
    inc::DOUBLE - need_amt - want_amt AS ret_amt,
    least(greatest(0.6::DOUBLE * ((1.0::DOUBLE - pct) * 100.0::DOUBLE)
      + 0.4::DOUBLE * least(greatest(days / 20.0::DOUBLE * 100.0::DOUBLE, 0.0), 100.0),
      0.0), 100.0) AS discipline_raw
  FROM b),
d AS (
  SELECT *,
    CASE WHEN has_inc THEN printf('%.4f', least(greatest(need_amt / incd, 0.0), 5.0))::DOUBLE + 0.0 ELSE 0.0 END AS need_ratio,
    CASE WHEN has_inc THEN printf('%.4f', least(greatest(want_amt / incd, 0.0), 5.0))::DOUBLE + 0.0 ELSE 0.0 END AS want_ratio,
    CASE WHEN has_inc THEN printf('%.4f', least(greatest(ret_amt / incd, -5.0), 1.0))::DOUBLE + 0.0 ELSE 0.0 END AS retained_income_ratio,
    CASE WHEN has_inc THEN printf('%.4f', least(greatest(inv_amt / incd, 0.0), 1.0))::DOUBLE + 0.0 ELSE 0.0 END AS active_savings_ratio,
    round_even(discipline_raw * 10.0, 0) / 10.0 + 0.0 AS discipline_score,
    (CASE WHEN has_inc THEN 1 ELSE 0 END
     + CASE WHEN nw_amt > 0 THEN 1 ELSE 0 END
     + CASE WHEN coalesce(credit_bureau_available, 1) != 0 THEN 1 ELSE 0 END
     + CASE WHEN coalesce(months_of_data_available, 6) >= 4 THEN 1 ELSE 0 END
     + CASE WHEN coalesce(account_tenure_years, 0) >= 1 THEN 1 ELSE 0 END) AS points,
    least(CASE WHEN coalesce(salary_hike_detected,0) != 0 THEN 30 ELSE 0 END
      + CASE WHEN coalesce(new_rent_payment,0) != 0 THEN 20 ELSE 0 END
      + CASE WHEN coalesce(education_spend_increase,0) != 0 THEN 20 ELSE 0 END
      + CASE WHEN coalesce(medical_expenses_spike,0) != 0 THEN 15 ELSE 0 END
      + CASE WHEN coalesce(marriage_indicators,0) != 0 THEN 25 ELSE 0 END
      + CASE WHEN coalesce(investment_maturity,0) != 0 THEN 10 ELSE 0 END
      + CASE WHEN coalesce(vehicle_insurance_lapse,0) != 0 THEN 20 ELSE 0 END, 100)::INTEGER
      AS propensity_score
  FROM c),
s AS (
  SELECT *, (points * 20)::DOUBLE AS data_completeness_score,
    CASE WHEN points >= 4 THEN 'High' WHEN points >= 2 THEN 'Medium' ELSE 'Low' END AS confidence_level,
    CASE WHEN has_inc THEN least(greatest(0.85::DOUBLE * ((retained_income_ratio / 0.4::DOUBLE) * 100.0::DOUBLE)
      + 0.15::DOUBLE * discipline_raw, 0.0), 100.0) ELSE 0.0 END AS capacity_raw
  FROM d)
"""

SCORED_CTE = ROW_SCORES_CTE + """,
r AS (
  SELECT *, (3*loan_page_visits + 10*loan_calculator_usage + time_on_loan_pages
      + 15*application_started_not_completed - last_visit_days_ago)::BIGINT AS sig
  FROM s),
k AS (
  SELECT *, 100.0::DOUBLE * (rank() OVER (ORDER BY sig) + (count(*) OVER (PARTITION BY sig) - 1) / 2.0)
      / (count(*) OVER ())::DOUBLE AS intent_raw
  FROM r),
scored AS (
  SELECT *, round_even(intent_raw * 10.0, 0) / 10.0 + 0.0 AS intent_score,
    round_even(capacity_raw * 10.0, 0) / 10.0 + 0.0 AS capacity_score,
    0.4::DOUBLE * intent_raw + 0.35::DOUBLE * capacity_raw + 0.25::DOUBLE * propensity_score AS composite_raw
  FROM k),
leads AS (
  SELECT *, round_even(composite_raw * 10.0, 0) / 10.0 + 0.0 AS composite_score,
    CASE WHEN composite_raw >= 75.0 THEN 'Hot' WHEN composite_raw >= 50.0 THEN 'Warm' ELSE 'Cold' END
      AS rag_status
  FROM scored)
"""

SCORE_LEADS_SQL = "WITH " + SCORED_CTE + """
SELECT customer_id, intent_score, need_ratio, want_ratio, retained_income_ratio,
  active_savings_ratio, discipline_score, data_completeness_score, confidence_level,
  capacity_score, propensity_score, composite_score, rag_status
FROM leads"""

MONTHLY_INCOME_SQL = """
SELECT customer_id,
  CASE WHEN employment_type = 'Salaried' THEN salary_credits ELSE other_income_credits END AS monthly_income,
  CASE WHEN employment_type = 'Salaried' THEN 'salary' ELSE 'other' END AS income_type
FROM (SELECT DISTINCT * FROM prospects)"""

CASH_FLOW_SEGMENTS_SQL = "WITH " + ROW_SCORES_CTE + """
SELECT customer_id,
  CASE WHEN has_inc THEN incd ELSE 0.0 END AS monthly_income_estimate,
  CASE WHEN has_inc THEN need_amt ELSE 0.0 END AS need_amount,
  CASE WHEN has_inc THEN want_amt ELSE 0.0 END AS want_amount,
  CASE WHEN has_inc THEN ret_amt ELSE 0.0 END AS retained_amount,
  need_ratio, want_ratio, retained_income_ratio, active_savings_ratio
FROM s"""

DISCIPLINE_SCORE_SQL = "WITH " + ROW_SCORES_CTE + """
SELECT customer_id, discipline_raw, discipline_score FROM s"""

DATA_CONFIDENCE_SQL = "WITH " + ROW_SCORES_CTE + """
SELECT customer_id, has_inc AS has_income, nw_amt > 0 AS has_spend,
  coalesce(credit_bureau_available, 1) != 0 AS has_bureau,
  coalesce(months_of_data_available, 6) >= 4 AS has_history,
  coalesce(account_tenure_years, 0) >= 1 AS has_tenure,
  data_completeness_score, confidence_level
FROM s"""

CAPACITY_SCORE_SQL = "WITH " + ROW_SCORES_CTE + """
SELECT customer_id, capacity_raw, round_even(capacity_raw * 10.0, 0) / 10.0 + 0.0 AS capacity_score
FROM s"""

PROPENSITY_SCORE_SQL = "WITH " + ROW_SCORES_CTE + """
SELECT customer_id, propensity_score,
  (CASE WHEN coalesce(salary_hike_detected,0) != 0 THEN 1 ELSE 0 END
   + CASE WHEN coalesce(new_rent_payment,0) != 0 THEN 1 ELSE 0 END
   + CASE WHEN coalesce(education_spend_increase,0) != 0 THEN 1 ELSE 0 END
   + CASE WHEN coalesce(medical_expenses_spike,0) != 0 THEN 1 ELSE 0 END
   + CASE WHEN coalesce(marriage_indicators,0) != 0 THEN 1 ELSE 0 END
   + CASE WHEN coalesce(investment_maturity,0) != 0 THEN 1 ELSE 0 END
   + CASE WHEN coalesce(vehicle_insurance_lapse,0) != 0 THEN 1 ELSE 0 END)::INTEGER AS event_count
FROM s"""

INTENT_PERCENTILE_SQL = """
WITH r AS (
  SELECT customer_id, (3*loan_page_visits + 10*loan_calculator_usage + time_on_loan_pages
      + 15*application_started_not_completed - last_visit_days_ago)::BIGINT AS signal
  FROM (SELECT DISTINCT * FROM prospects)),
k AS (
  SELECT customer_id, signal,
    rank() OVER (ORDER BY signal) + (count(*) OVER (PARTITION BY signal) - 1) / 2.0 AS avg_rank,
    count(*) OVER () AS n
  FROM r)
SELECT customer_id, signal, avg_rank, 100.0::DOUBLE * avg_rank / n::DOUBLE AS percentile FROM k"""

LOW_DISCIPLINE_FLAG_SQL = """
SELECT customer_id,
  CASE WHEN coalesce(pct_income_spent_within_3_days > 0.6::DOUBLE AND days_to_balance_depletion <= 6, false)
    THEN 1 ELSE 0 END AS flag,
  low_financial_discipline_flag AS stored_flag,
  (CASE WHEN coalesce(pct_income_spent_within_3_days > 0.6::DOUBLE AND days_to_balance_depletion <= 6, false)
    THEN 1 ELSE 0 END) IS DISTINCT FROM low_financial_discipline_flag AS mismatch
FROM (SELECT DISTINCT * FROM prospects)"""

SPEND_VELOCITY_ESTIMATE_SQL = """
WITH b AS (
  SELECT customer_id,
    (coalesce(upi_food_dining,0) + coalesce(upi_shopping,0) + coalesce(upi_entertainment,0)
      + coalesce(upi_travel,0))::DOUBLE
      / greatest(coalesce(CASE WHEN employment_type = 'Salaried' THEN salary_credits
                               ELSE other_income_credits END, 0), 1)::DOUBLE AS ratio
  FROM (SELECT DISTINCT * FROM prospects)),
e AS (
  SELECT customer_id, round_even(least(greatest(0.12::DOUBLE + ratio * 0.85::DOUBLE, 0.02), 0.98)
      * 1000.0, 0) / 1000.0 + 0.0 AS est_pct
  FROM b)
SELECT customer_id, est_pct,
  least(greatest(round_even(28.0::DOUBLE * (1.0::DOUBLE - est_pct), 0), 1.0), 28.0)::INTEGER AS est_days
FROM e"""

CONVERSION_PRIOR_SQL = """
SELECT customer_id, least(greatest(0.01::DOUBLE
    + ((CASE WHEN coalesce(loan_calculator_usage > 0, false) THEN 1.0 ELSE 0.0 END)::DOUBLE * 0.1::DOUBLE
       + (CASE WHEN coalesce(application_started_not_completed = 1, false) THEN 1.0 ELSE 0.0 END)::DOUBLE * 0.15::DOUBLE)
    + ((CASE WHEN coalesce(salary_hike_detected = 1, false) THEN 1.0 ELSE 0.0 END)::DOUBLE
       + (CASE WHEN coalesce(new_rent_payment = 1, false) THEN 1.0 ELSE 0.0 END)::DOUBLE
       + (CASE WHEN coalesce(marriage_indicators = 1, false) THEN 1.0 ELSE 0.0 END)::DOUBLE) * 0.05::DOUBLE
    + (CASE WHEN coalesce(credit_score > 750, false) THEN 1.0 ELSE 0.0 END)::DOUBLE * 0.02::DOUBLE
    + (CASE WHEN coalesce(credit_score < 600, false) THEN 1.0 ELSE 0.0 END)::DOUBLE * -0.1::DOUBLE,
    0.0), 1.0) + 0.0 AS prior
FROM (SELECT DISTINCT * FROM prospects)"""

NORMALIZE_EMPLOYER_SQL = """
WITH e AS (
  SELECT customer_id, employer_name,
    CASE WHEN occupation = 'Government Employee' THEN 'Government of India'
         WHEN employment_type = 'Self-employed' THEN 'Self'
         WHEN employment_type = 'Gig/Freelance' THEN 'Freelance'
         ELSE employer_name END AS employer
  FROM (SELECT DISTINCT * FROM prospects))
SELECT customer_id, employer, employer IS DISTINCT FROM employer_name AS changed FROM e"""

LEAD_PAGE_SQL = "WITH " + SCORED_CTE + """
SELECT (row_number() OVER (ORDER BY composite_score DESC, customer_id))::INTEGER AS position,
  customer_id, name, city, composite_score, intent_score, capacity_score, propensity_score, rag_status,
  CASE WHEN products_viewed IS NULL OR products_viewed = 'None' THEN 'Personal Loan'
       ELSE products_viewed END AS recommended_product,
  (CASE WHEN coalesce(loan_amount_taken, 0) > 0 THEN loan_amount_taken ELSE 500000 END)::BIGINT
    AS estimated_amount,
  'Pending' AS status
FROM leads WHERE rag_status = 'Hot'
ORDER BY composite_score DESC, customer_id LIMIT 25"""

FILTER_LEADS_SQL = "WITH " + SCORED_CTE + """
SELECT customer_id, rag_status, products_viewed, city, composite_score FROM leads
WHERE lower(rag_status) = 'warm' AND lower(products_viewed) = 'home loan' AND lower(city) = 'pune'"""

LOOKUP_LEAD_SQL = "WITH " + SCORED_CTE + """,
req(requested_id) AS (VALUES ('CUST000000001'), ('CUST000000005'), ('cust000000005'),
                              ('CUST999999999'))
SELECT requested_id, leads.customer_id IS NOT NULL AS found, name, rag_status, composite_score
FROM req LEFT JOIN leads ON leads.customer_id = req.requested_id"""

DEFAULT_OFFER_SQL = "WITH " + SCORED_CTE + """
SELECT customer_id,
  CASE WHEN products_viewed IS NULL OR products_viewed = 'None' THEN 'Personal Loan'
       ELSE products_viewed END AS product,
  (CASE WHEN coalesce(loan_amount_taken, 0) > 0 THEN loan_amount_taken ELSE 500000 END)::BIGINT
    AS estimated_amount,
  trunc(composite_raw)::BIGINT::VARCHAR || '%' AS confidence
FROM leads"""

LIFE_EVENTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM prospects),
e AS (
  SELECT customer_id, 1 AS o, 'Salary Hike Detected' AS event FROM p WHERE salary_hike_detected = 1
  UNION ALL SELECT customer_id, 2, 'New Rent Payment' FROM p WHERE new_rent_payment = 1
  UNION ALL SELECT customer_id, 3, 'Education Spend Increase' FROM p WHERE education_spend_increase = 1
  UNION ALL SELECT customer_id, 4, 'Medical Expense Spike' FROM p WHERE medical_expenses_spike = 1
  UNION ALL SELECT customer_id, 5, 'Marriage Indicators' FROM p WHERE marriage_indicators = 1)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY o))::INTEGER AS position,
  event
FROM e"""

INCOME_ANALYSIS_SQL = """
WITH b AS (
  SELECT customer_id,
    coalesce(CASE WHEN employment_type = 'Salaried' THEN salary_credits
                  ELSE other_income_credits END, 0)::BIGINT AS estimated_monthly_income,
    CASE WHEN employment_type = 'Salaried' THEN 'Salaried' ELSE 'Business/Other' END AS income_type,
    (coalesce(upi_food_dining,0) + coalesce(upi_groceries,0) + coalesce(upi_rent,0)
      + coalesce(upi_utility_bills,0) + coalesce(upi_medical,0))::BIGINT AS needs,
    (coalesce(upi_shopping,0) + coalesce(upi_entertainment,0) + coalesce(upi_travel,0)
      + coalesce(upi_subscription_services,0))::BIGINT AS wants,
    coalesce(upi_investments_sip, 0)::BIGINT AS investments,
    coalesce(total_emi_burden, 0)::BIGINT AS emis
  FROM (SELECT DISTINCT * FROM prospects))
SELECT customer_id, estimated_monthly_income, income_type, needs, wants, investments, emis,
  estimated_monthly_income - (needs + emis) AS disposable_income,
  CASE WHEN estimated_monthly_income > 0
       THEN printf('%.1f', emis::DOUBLE / estimated_monthly_income::DOUBLE * 100.0::DOUBLE)::DOUBLE + 0.0
       ELSE 0.0 END AS foir
FROM b"""

BEST_CONTACT_TIME_SQL = """
SELECT customer_id, occupation,
  CASE occupation
    WHEN 'IT Professional' THEN 'Weekday evenings, 7-9 PM'
    WHEN 'Government Employee' THEN 'Lunch hour, 1-2 PM'
    WHEN 'Doctor' THEN 'Weekend mornings, 10-12 PM'
    WHEN 'Business Owner' THEN 'Weekday mornings, 10-12 PM'
    WHEN 'Teacher' THEN 'After school hours, 4-6 PM'
    WHEN 'Engineer' THEN 'Weekday evenings, 6-8 PM'
    WHEN 'CA' THEN 'Weekday mornings, 9-11 AM'
    WHEN 'Freelancer' THEN 'Weekday afternoons, 2-5 PM'
    WHEN 'Gig Worker' THEN 'Evenings, 6-9 PM'
    ELSE 'Weekday afternoons, 2-4 PM' END AS best_contact_time
FROM (SELECT DISTINCT * FROM prospects)"""

TOP_HOT_LEADS_SQL = "WITH " + SCORED_CTE + """
SELECT (row_number() OVER (ORDER BY composite_raw DESC, customer_id))::INTEGER AS rank,
  customer_id, name, composite_score
FROM leads WHERE rag_status = 'Hot' ORDER BY composite_raw DESC, customer_id LIMIT 5"""

SPENDING_RANKING_SQL = """
WITH p AS (SELECT DISTINCT * FROM prospects),
e AS (
  SELECT customer_id, 0 AS o, 'Food & Dining' AS category, coalesce(upi_food_dining, 0) AS amount FROM p
  UNION ALL SELECT customer_id, 1, 'Groceries', coalesce(upi_groceries, 0) FROM p
  UNION ALL SELECT customer_id, 2, 'Shopping', coalesce(upi_shopping, 0) FROM p
  UNION ALL SELECT customer_id, 3, 'Rent', coalesce(upi_rent, 0) FROM p
  UNION ALL SELECT customer_id, 4, 'Travel', coalesce(upi_travel, 0) FROM p
  UNION ALL SELECT customer_id, 5, 'Medical', coalesce(upi_medical, 0) FROM p)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY amount DESC, o))::INTEGER
  AS rank, category, amount::BIGINT AS amount
FROM e"""

TIER_COUNTS_CTE = SCORED_CTE + """,
t AS (
  SELECT count(*)::BIGINT AS n,
    count(*) FILTER (WHERE rag_status = 'Hot')::BIGINT AS hot,
    count(*) FILTER (WHERE rag_status = 'Warm')::BIGINT AS warm,
    count(*) FILTER (WHERE rag_status = 'Cold')::BIGINT AS cold,
    coalesce(sum(loan_amount_taken) FILTER (WHERE rag_status IN ('Hot', 'Warm')), 0)::BIGINT AS hw,
    count(*) FILTER (WHERE composite_score > 20)::BIGINT AS qualified,
    coalesce(sum(round_even(composite_score * 10.0, 0)::BIGINT), 0)::BIGINT AS tenths,
    count(*) FILTER (WHERE actually_took_loan = 1)::BIGINT AS converted
  FROM leads),
tv AS (
  SELECT *, (CASE WHEN hw = 0 THEN 1500000 * hot + 500000 * warm ELSE hw END)::BIGINT AS book,
    hot::DOUBLE * 0.35::DOUBLE + warm::DOUBLE * 0.1::DOUBLE AS predicted
  FROM t)
"""

TIER_DISTRIBUTION_SQL = "WITH " + TIER_COUNTS_CTE + """
SELECT 'Hot' AS rag_status, hot AS lead_count FROM tv
UNION ALL SELECT 'Warm', warm FROM tv UNION ALL SELECT 'Cold', cold FROM tv"""

LEAD_BOOK_VALUE_SQL = "WITH " + TIER_COUNTS_CTE + """
SELECT book AS book_value, round_even(book::DOUBLE / 10000000.0::DOUBLE * 100.0, 0) / 100.0 + 0.0
  AS book_value_cr, CASE WHEN hw = 0 THEN 'fallback' ELSE 'amounts' END AS basis
FROM tv"""

PREDICTED_CONVERSION_SQL = "WITH " + TIER_COUNTS_CTE + """
SELECT predicted AS predicted_count,
  CASE WHEN n = 0 THEN 0.0 ELSE predicted / n::DOUBLE * 100.0::DOUBLE END AS predicted_rate
FROM tv"""

DASHBOARD_KPIS_SQL = "WITH " + TIER_COUNTS_CTE + """
SELECT n AS total_prospects, hot AS hot_leads, warm AS warm_leads, cold AS cold_leads,
  round_even(book::DOUBLE / 10000000.0::DOUBLE * 100.0, 0) / 100.0 + 0.0 AS book_value_cr,
  printf('%.1f', CASE WHEN n = 0 THEN 0.0 ELSE predicted / n::DOUBLE * 100.0::DOUBLE END)::DOUBLE + 0.0
    AS predicted_conversion_rate,
  CASE WHEN n = 0 THEN 0.0
       ELSE (round_even(tenths::DOUBLE / n::DOUBLE, 0) + 0.0) / 10.0 END AS avg_lead_score
FROM tv"""

CONVERSION_FUNNEL_SQL = "WITH " + TIER_COUNTS_CTE + """
SELECT 1::INTEGER AS stage_no, 'Total Customers' AS stage, n AS customers FROM tv
UNION ALL SELECT 2, 'Qualified', qualified FROM tv
UNION ALL SELECT 3, 'Warm Leads', warm FROM tv
UNION ALL SELECT 4, 'Hot Leads', hot FROM tv"""

CONVERSION_SUMMARY_SQL = "WITH " + TIER_COUNTS_CTE + """,
cs AS (
  SELECT *, printf('%.2f', CASE WHEN n = 0 THEN 0.0 ELSE predicted / n::DOUBLE * 100.0::DOUBLE END)::DOUBLE
      + 0.0 AS prate
  FROM tv)
SELECT 1.0::DOUBLE AS baseline_conversion_rate,
  printf('%.2f', CASE WHEN n = 0 THEN 0.0 ELSE converted::DOUBLE / n::DOUBLE * 100.0::DOUBLE END)::DOUBLE
    + 0.0 AS actual_conversion_rate,
  prate AS predicted_conversion_rate, converted AS actual_converted_count,
  round_even(predicted, 0)::BIGINT AS predicted_converted_count,
  printf('%.1f', prate / 1.0::DOUBLE)::DOUBLE + 0.0 AS improvement_multiplier
FROM cs"""

CONVERSION_BY_PRODUCT_SQL = """
SELECT products_viewed AS loan_type, coalesce(sum(actually_took_loan), 0)::BIGINT AS converted,
  count(*)::BIGINT AS total
FROM (SELECT DISTINCT * FROM prospects)
WHERE products_viewed IS NOT NULL AND products_viewed != 'None'
GROUP BY products_viewed"""

PAGE_COUNT_SQL = "WITH " + SCORED_CTE + """
SELECT count(*)::BIGINT AS total, greatest(1, ceil(count(*) / 25.0))::BIGINT AS pages
FROM leads WHERE lower(rag_status) = 'hot'"""

PRODUCT_DEMAND_SPLIT_SQL = """
WITH v AS (
  SELECT products_viewed AS product, count(*)::BIGINT AS viewers
  FROM (SELECT DISTINCT * FROM prospects)
  WHERE products_viewed IS NOT NULL AND products_viewed != 'None' GROUP BY products_viewed)
SELECT product, viewers, 100.0::DOUBLE * viewers::DOUBLE / (sum(viewers) OVER ())::DOUBLE AS share_pct
FROM v"""

LEAD_TREND_SQL = "WITH " + SCORED_CTE + """,
days AS (SELECT range::INTEGER AS day_ago FROM range(1, 31))
SELECT day_ago, count(leads.customer_id)::BIGINT AS leads,
  count(leads.customer_id) FILTER (WHERE rag_status = 'Hot')::BIGINT AS hot_leads
FROM days LEFT JOIN leads ON leads.last_visit_days_ago = days.day_ago
GROUP BY day_ago"""

INGEST_PROSPECTS_SQL = """
SELECT * REPLACE (
  coalesce(pct_income_spent_within_3_days, 0.15::DOUBLE) AS pct_income_spent_within_3_days,
  coalesce(days_to_balance_depletion, 20)::INTEGER AS days_to_balance_depletion,
  coalesce(credit_bureau_available, 1)::INTEGER AS credit_bureau_available,
  coalesce(months_of_data_available, 6)::INTEGER AS months_of_data_available,
  coalesce(account_tenure_years, 0)::INTEGER AS account_tenure_years,
  coalesce(salary_credits, 0)::BIGINT AS salary_credits,
  coalesce(other_income_credits, 0)::BIGINT AS other_income_credits,
  coalesce(upi_food_dining, 0)::BIGINT AS upi_food_dining,
  coalesce(upi_groceries, 0)::BIGINT AS upi_groceries,
  coalesce(upi_shopping, 0)::BIGINT AS upi_shopping,
  coalesce(upi_rent, 0)::BIGINT AS upi_rent,
  coalesce(upi_emi_payments, 0)::BIGINT AS upi_emi_payments,
  coalesce(upi_investments_sip, 0)::BIGINT AS upi_investments_sip,
  coalesce(upi_insurance_premium, 0)::BIGINT AS upi_insurance_premium,
  coalesce(upi_education, 0)::BIGINT AS upi_education,
  coalesce(upi_travel, 0)::BIGINT AS upi_travel,
  coalesce(upi_entertainment, 0)::BIGINT AS upi_entertainment,
  coalesce(upi_fuel, 0)::BIGINT AS upi_fuel,
  coalesce(upi_medical, 0)::BIGINT AS upi_medical,
  coalesce(upi_subscription_services, 0)::BIGINT AS upi_subscription_services,
  coalesce(upi_utility_bills, 0)::BIGINT AS upi_utility_bills,
  coalesce(upi_loan_repayments, 0)::BIGINT AS upi_loan_repayments,
  coalesce(total_emi_burden, 0)::BIGINT AS total_emi_burden,
  coalesce(products_viewed, 'None') AS products_viewed)
FROM (SELECT DISTINCT * FROM prospects)"""
