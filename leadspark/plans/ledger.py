"""Jobs over the UPI ledger and the clickstream."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from ..operators import clickstream as C
from ..operators import feeds as E
from ..operators import history as H
from ..operators import journeys as J
from ..operators import leads as L
from ..operators import ledger as G
from ..operators.prospects import intent_signal
from ..policy import LIFE_EVENT_POINTS
from . import materialize as M
from ..sources import tables
from .leads import SCORED_CTE, customer_ids, customers


#: Bytes of ledger files whose postings one task compares.
LEDGER_BYTES_IN_TASK = 8 << 20


def compute_spend_series(spark: SparkSession, base: str) -> DataFrame:
    """Build the six-month series from the ledger (no reuse)."""
    tasks = max(1, math.ceil(M.input_bytes(spark, base, "upi_txns") / LEDGER_BYTES_IN_TASK))
    return G.monthly_spend_series(tables.upi_txns(spark, base), tasks=tasks)


def spend_series(spark: SparkSession, base: str) -> DataFrame:
    """The six-month series for the current ledger: read from its written
    copy (partitioned by month), building it first if there is none."""
    return M.reuse_or_build(spark, base, "monthly_spend_series", ["upi_txns"],
                            lambda: compute_spend_series(spark, base), ["month"])


def monthly_spend_series_job(spark: SparkSession, base: str) -> DataFrame:
    """The six-month series, written partitioned by month for this ledger."""
    return spend_series(spark, base).select("customer_id", "month", "category", "amount", "txn_count")


def income_trend_job(spark: SparkSession, base: str) -> DataFrame:
    """Six monthly incomes per ledger customer, zero-filled."""
    return G.income_trend(spend_series(spark, base))


def monthly_features_job(spark: SparkSession, base: str) -> DataFrame:
    """Income estimate, regularity, FOIR and disposable income from the series."""
    return G.monthly_features(customers(spark, base, "employment_type", "total_emi_burden"), spend_series(spark, base))


def detect_life_events_job(spark: SparkSession, base: str) -> DataFrame:
    """Seven life events detected from the series, with the capped score."""
    return G.detect_life_events(spend_series(spark, base))


def ledger_quality_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Data-quality counts for the ledger feed."""
    return G.ledger_quality_report(tables.upi_txns(spark, base))


def late_arrival_profile_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows per day of arrival delay for the ledger and the clickstream."""
    return G.late_arrival_profile(tables.upi_txns(spark, base), tables.page_events(spark, base))


def key_alignment_job(spark: SparkSession, base: str) -> DataFrame:
    """Missing, extra and repeated keys between the snapshot and the ledger."""
    return G.key_alignment(tables.prospects(spark, base), tables.upi_txns(spark, base))


def clickstream_intent_features_job(spark: SparkSession, base: str) -> DataFrame:
    """The five intent features per prospect from the clickstream."""
    return C.clickstream_intent_features(tables.page_events(spark, base), customer_ids(spark, base))


def ledger_spend_velocity_job(spark: SparkSession, base: str) -> DataFrame:
    """How fast each customer spends each month's largest credit."""
    return E.spend_velocity(tables.upi_txns(spark, base))


def debt_exposure_job(spark: SparkSession, base: str) -> DataFrame:
    """Instalments paid from the account against those the credit bureau reports."""
    return G.debt_exposure(customers(spark, base, "employment_type", "total_emi_burden", "credit_bureau_available"),
                           spend_series(spark, base))


def feature_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Browsing and cash flow of every customer as known at six month starts,
    for training without looking ahead."""
    return H.feature_history(customer_ids(spark, base), tables.page_events(spark, base), tables.upi_txns(spark, base))


def application_journeys_job(spark: SparkSession, base: str) -> DataFrame:
    """Customers per product and step from the first view to an application."""
    return J.application_journeys(tables.page_events(spark, base))


#: What the scores read from the snapshot even where the feeds are used.
SNAPSHOT_ONLY = ("employment_type", "total_emi_burden", "pct_income_spent_within_3_days", "days_to_balance_depletion",
                 "credit_bureau_available", "months_of_data_available", "account_tenure_years")


def score_leads_from_feeds_job(spark: SparkSession, base: str) -> DataFrame:
    """Every customer scored by browsing from the clickstream, and income, spend
    and life events from the ledger. The scored table is written."""
    def scored() -> DataFrame:
        rows = E.with_feed_values(customers(spark, base, *SNAPSHOT_ONLY), spend_series(spark, base),
                                  clickstream_intent_features_job(spark, base))
        return L.score_leads(rows, intent_signal(), keep=["customer_id"])

    table = M.reuse_or_build(spark, base, "scored_from_feeds", ["prospects", "upi_txns", "page_events"], scored, ["rag_status"])
    return table.select("customer_id", "intent_score", "capacity_score", "propensity_score", "composite_score", "rag_status")


# ---------------------------------------------------------------- DuckDB statements
# DuckDB SQL over the tables registered as views, stating what the jobs
# above return. RE2's \s is ASCII, so Unicode white space is spelled out.

SERIES_CTE = r"""
t AS (SELECT DISTINCT * FROM upi_txns),
series AS (
  SELECT customer_id,
    ((year(txn_ts) - 2026) * 12 + month(txn_ts) - 7 + 1)::INTEGER AS month,
    replace(lower(regexp_replace(category, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')),
            ' ', '_') AS category,
    sum(amount)::BIGINT AS amount, count(*)::BIGINT AS txn_count
  FROM t
  WHERE status = 'SUCCESS' AND amount IS NOT NULL AND category IS NOT NULL
    AND txn_ts >= TIMESTAMP '2026-07-01' AND txn_ts < TIMESTAMP '2027-01-01'
  GROUP BY ALL)
"""

MONTHLY_SPEND_SERIES_SQL = "WITH " + SERIES_CTE + """
SELECT customer_id, month, category, amount, txn_count FROM series"""

INCOME_TREND_SQL = "WITH " + SERIES_CTE + """,
cm AS (SELECT DISTINCT customer_id, m.range::INTEGER AS month FROM series, range(1, 7) m),
inc AS (
  SELECT customer_id, month,
    sum(amount) FILTER (WHERE category = 'salary') AS salary,
    sum(amount) FILTER (WHERE category = 'other_income') AS other_income
  FROM series GROUP BY customer_id, month)
SELECT customer_id, month, coalesce(salary, 0)::BIGINT AS salary,
  coalesce(other_income, 0)::BIGINT AS other_income,
  (coalesce(salary, 0) + coalesce(other_income, 0))::BIGINT AS income
FROM cm LEFT JOIN inc USING (customer_id, month)"""

WIDE_CTE = SERIES_CTE + """,
wide AS (
  SELECT customer_id, month,
    coalesce(sum(amount) FILTER (WHERE category = 'salary'), 0) AS salary,
    coalesce(sum(amount) FILTER (WHERE category = 'other_income'), 0) AS other_income,
    coalesce(sum(amount) FILTER (WHERE category IN ('emi_payments', 'loan_repayments')), 0) AS emi,
    coalesce(sum(amount) FILTER (WHERE category IN ('food_dining', 'groceries', 'rent',
                                                     'utility_bills', 'medical')), 0) AS needs
  FROM series GROUP BY customer_id, month)
"""

MONTHLY_FEATURES_SQL = "WITH " + WIDE_CTE + """,
p AS (SELECT DISTINCT customer_id, employment_type, total_emi_burden FROM prospects),
m AS (
  SELECT p.customer_id, coalesce(p.employment_type = 'Salaried', false) AS sal,
    coalesce(p.total_emi_burden, 0)::DOUBLE AS bureau, k.range AS month
  FROM p, range(1, 7) k),
x AS (
  SELECT m.customer_id, m.sal, m.bureau, m.month,
    (CASE WHEN m.sal THEN coalesce(w.salary, 0) ELSE coalesce(w.other_income, 0) END)::DOUBLE AS inc,
    coalesce(w.emi, 0)::DOUBLE AS emi, coalesce(w.needs, 0)::DOUBLE AS needs
  FROM m LEFT JOIN wide w ON w.customer_id = m.customer_id AND w.month = m.month),
agg AS (
  SELECT customer_id, any_value(sal) AS sal, any_value(bureau) AS bureau,
    list(inc ORDER BY month) AS incs, sum(emi) AS emi_total, sum(needs) AS need_total
  FROM x GROUP BY customer_id),
mean AS (
  SELECT *, (0.0 + incs[1] + incs[2] + incs[3] + incs[4] + incs[5] + incs[6]) / 6.0 AS mu
  FROM agg),
f AS (
  SELECT *, sqrt((0.0 + (incs[1] - mu) * (incs[1] - mu) + (incs[2] - mu) * (incs[2] - mu)
      + (incs[3] - mu) * (incs[3] - mu) + (incs[4] - mu) * (incs[4] - mu)
      + (incs[5] - mu) * (incs[5] - mu) + (incs[6] - mu) * (incs[6] - mu)) / 6.0) AS sd,
    emi_total / 6.0 + bureau AS emis, need_total / 6.0 AS needs
  FROM mean)
SELECT customer_id, mu AS estimated_monthly_income,
  CASE WHEN sal THEN 'salary' ELSE 'credits' END AS income_method,
  CASE WHEN mu > 0 THEN least(greatest(1.0 - sd / mu, 0.0), 1.0) ELSE 0.0 END AS income_regularity_score,
  CASE WHEN mu > 0 THEN printf('%.1f', emis / mu * 100.0)::DOUBLE + 0.0 ELSE 0.0 END AS foir,
  mu - needs - emis AS disposable_income
FROM f"""

DETECT_LIFE_EVENTS_SQL = "WITH " + SERIES_CTE + """,
w AS (
  SELECT customer_id, category,
    coalesce(sum(amount) FILTER (WHERE month <= 3), 0) AS a,
    coalesce(sum(amount) FILTER (WHERE month >= 4), 0) AS b,
    greatest(coalesce(sum(amount) FILTER (WHERE month = 4), 0),
             coalesce(sum(amount) FILTER (WHERE month = 5), 0),
             coalesce(sum(amount) FILTER (WHERE month = 6), 0)) AS peak_b
  FROM series GROUP BY customer_id, category),
c AS (SELECT DISTINCT customer_id FROM series),
e AS (
  SELECT c.customer_id,
    coalesce(bool_or(category = 'salary' AND a > 0 AND 10 * b >= 11 * a), false) AS salary_hike,
    NOT coalesce(bool_or(category = 'rent' AND a != 0), false)
      AND coalesce(bool_or(category = 'rent' AND b > 0), false) AS new_rent,
    coalesce(bool_or(category = 'education' AND a > 0 AND 2 * b >= 3 * a), false) AS education_increase,
    coalesce(bool_or(category = 'medical' AND a > 0 AND peak_b >= a), false) AS medical_spike,
    coalesce(bool_or(category = 'shopping' AND a > 0 AND peak_b >= a), false) AS marriage,
    coalesce(bool_or(category = 'investments_sip' AND a > 0 AND b = 0), false) AS investment_maturity,
    coalesce(bool_or(category = 'insurance_premium' AND a > 0 AND b = 0), false) AS insurance_lapse
  FROM c LEFT JOIN w USING (customer_id) GROUP BY c.customer_id)
SELECT customer_id,
  least((CASE WHEN salary_hike THEN 30 ELSE 0 END) + (CASE WHEN new_rent THEN 20 ELSE 0 END)
    + (CASE WHEN education_increase THEN 20 ELSE 0 END) + (CASE WHEN medical_spike THEN 15 ELSE 0 END)
    + (CASE WHEN marriage THEN 25 ELSE 0 END) + (CASE WHEN investment_maturity THEN 10 ELSE 0 END)
    + (CASE WHEN insurance_lapse THEN 20 ELSE 0 END), 100)::INTEGER AS propensity_score,
  list_sort(list_filter([
    CASE WHEN salary_hike THEN 'salary_hike' END, CASE WHEN new_rent THEN 'new_rent' END,
    CASE WHEN education_increase THEN 'education_increase' END,
    CASE WHEN medical_spike THEN 'medical_spike' END, CASE WHEN marriage THEN 'marriage' END,
    CASE WHEN investment_maturity THEN 'investment_maturity' END,
    CASE WHEN insurance_lapse THEN 'insurance_lapse' END], lambda x: x IS NOT NULL)) AS events
FROM e"""

LEDGER_QUALITY_REPORT_SQL = r"""
WITH n AS (
  SELECT *, replace(lower(regexp_replace(category,
    '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')),
    ' ', '_') AS norm
  FROM upi_txns),
q AS (
  SELECT (count(*) - count(DISTINCT txn_id))::BIGINT AS repeated,
    count(*) FILTER (WHERE category IS NULL)::BIGINT AS null_category,
    count(*) FILTER (WHERE category IS NOT NULL AND category != norm)::BIGINT AS unnormalized_category,
    count(*) FILTER (WHERE amount IS NULL)::BIGINT AS null_amount,
    count(*) FILTER (WHERE NOT coalesce(status = 'SUCCESS', false))::BIGINT AS not_success,
    count(*) FILTER (WHERE txn_ts < TIMESTAMP '2026-07-01' OR txn_ts >= TIMESTAMP '2027-01-01')::BIGINT
      AS out_of_window
  FROM n)
SELECT 'repeated' AS "check", repeated AS "rows" FROM q
UNION ALL SELECT 'null_category', null_category FROM q
UNION ALL SELECT 'unnormalized_category', unnormalized_category FROM q
UNION ALL SELECT 'null_amount', null_amount FROM q
UNION ALL SELECT 'not_success', not_success FROM q
UNION ALL SELECT 'out_of_window', out_of_window FROM q"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH d AS (
  SELECT 'upi_txns' AS source,
    floor((epoch_us(posted_at) - epoch_us(txn_ts)) / 86400000000)::INTEGER AS delay_days
  FROM (SELECT DISTINCT * FROM upi_txns)
  UNION ALL
  SELECT 'page_events', floor((epoch_us(received_at) - epoch_us(event_ts)) / 86400000000)::INTEGER
  FROM (SELECT DISTINCT * FROM page_events))
SELECT source, delay_days, count(*)::BIGINT AS "rows" FROM d WHERE delay_days IS NOT NULL
GROUP BY source, delay_days"""

KEY_ALIGNMENT_SQL = """
WITH p AS (SELECT customer_id, count(*)::BIGINT AS n FROM prospects GROUP BY customer_id),
l AS (SELECT DISTINCT customer_id FROM upi_txns),
r AS (
  SELECT customer_id, count(*)::BIGINT AS n FROM (
    SELECT txn_id, any_value(customer_id) AS customer_id FROM upi_txns GROUP BY txn_id
    HAVING count(*) > 1) GROUP BY customer_id)
SELECT customer_id, 'no_ledger' AS issue, 1::BIGINT AS count FROM p
  WHERE customer_id NOT IN (SELECT customer_id FROM l WHERE customer_id IS NOT NULL)
UNION ALL SELECT customer_id, 'no_prospect', 1 FROM l
  WHERE customer_id NOT IN (SELECT customer_id FROM p WHERE customer_id IS NOT NULL)
UNION ALL SELECT customer_id, 'repeated_prospect', n FROM p WHERE n > 1
UNION ALL SELECT customer_id, 'repeated_txn', n FROM r"""

CLICK_AGG_CTE = """
e AS (SELECT DISTINCT * FROM page_events WHERE customer_id IS NOT NULL),
a AS (
  SELECT customer_id,
    count(*) FILTER (WHERE event_type = 'page_view') AS views,
    count(*) FILTER (WHERE event_type = 'calculator_use') AS calc,
    coalesce(sum(dwell_seconds) FILTER (WHERE event_type = 'page_view'), 0) AS dwell,
    coalesce(list(DISTINCT product) FILTER (WHERE event_type = 'application_start'
                                             AND product IS NOT NULL), []) AS started,
    coalesce(list(DISTINCT product) FILTER (WHERE event_type = 'application_submit'
                                             AND product IS NOT NULL), []) AS submitted,
    max(event_ts) FILTER (WHERE event_type = 'page_view') AS last_view
  FROM e GROUP BY customer_id)
"""

CLICK_FEATURES_SELECT = """
SELECT customer_id, coalesce(views, 0)::INTEGER AS loan_page_visits,
  coalesce(calc, 0)::INTEGER AS loan_calculator_usage,
  floor(coalesce(dwell, 0) / 60)::INTEGER AS time_on_loan_pages,
  (CASE WHEN len(list_filter(coalesce(started, []), lambda x: NOT list_contains(coalesce(submitted, []), x))) > 0
        THEN 1 ELSE 0 END)::INTEGER AS application_started_not_completed,
  coalesce(floor((epoch_us(TIMESTAMP '2027-01-01') - epoch_us(last_view)) / 86400000000)::INTEGER, 30)
    AS last_visit_days_ago
"""

CLICKSTREAM_INTENT_FEATURES_SQL = "WITH " + CLICK_AGG_CTE + """,
p AS (SELECT DISTINCT customer_id FROM prospects)
""" + CLICK_FEATURES_SELECT + """
FROM p LEFT JOIN a USING (customer_id)"""

DEBT_EXPOSURE_SQL = f"""
WITH f AS ({MONTHLY_FEATURES_SQL}),
{SERIES_CTE},
i AS (SELECT customer_id, sum(amount)::DOUBLE / 6 AS paid FROM series
  WHERE category IN ('emi_payments', 'loan_repayments') GROUP BY customer_id),
x AS (
  SELECT p.customer_id, coalesce(i.paid, 0) AS paid,
    CASE WHEN coalesce(p.credit_bureau_available, 1) != 0 THEN p.total_emi_burden END AS reported,
    f.estimated_monthly_income AS income
  FROM (SELECT DISTINCT customer_id, credit_bureau_available, total_emi_burden FROM prospects) p
  JOIN f USING (customer_id) LEFT JOIN i USING (customer_id))
SELECT customer_id, paid, reported,
  CASE WHEN reported IS NOT NULL THEN greatest(reported - paid, 0.0::DOUBLE) END AS elsewhere,
  CASE WHEN reported IS NOT NULL THEN greatest(paid - reported, 0.0::DOUBLE) END AS unreported,
  CASE WHEN reported > paid THEN reported::DOUBLE ELSE paid END AS exposure,
  CASE WHEN income > 0 THEN 100.0::DOUBLE * (CASE WHEN reported > paid THEN reported::DOUBLE ELSE paid END) / income END AS exposure_pct
FROM x"""

FEATURE_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT customer_id FROM prospects),
m AS (SELECT range::DATE AS as_of FROM range(DATE '2026-08-01', DATE '2027-01-02', INTERVAL 1 MONTH)),
e AS (SELECT DISTINCT * FROM page_events WHERE customer_id IS NOT NULL),
t AS (SELECT DISTINCT * FROM upi_txns WHERE status = 'SUCCESS'),
a AS (
  SELECT customer_id, as_of,
    count(*) FILTER (WHERE event_type = 'page_view') AS views,
    count(*) FILTER (WHERE event_type = 'calculator_use') AS calc,
    sum(dwell_seconds) FILTER (WHERE event_type = 'page_view') AS dwell,
    max(event_ts) FILTER (WHERE event_type = 'page_view') AS last_view
  FROM e JOIN m ON event_ts < as_of AND received_at < as_of GROUP BY ALL),
o AS (
  SELECT DISTINCT customer_id, as_of FROM (
    SELECT customer_id, as_of, product FROM e JOIN m ON event_ts < as_of AND received_at < as_of
    WHERE product IS NOT NULL GROUP BY ALL
    HAVING bool_or(event_type = 'application_start') AND NOT bool_or(event_type = 'application_submit'))),
c AS (
  SELECT customer_id, as_of, sum(amount) FILTER (WHERE direction = 'CR') AS income, sum(amount) FILTER (WHERE direction = 'DR') AS spend
  FROM t JOIN m ON txn_ts >= as_of - INTERVAL 1 MONTH AND txn_ts < as_of AND posted_at < as_of GROUP BY ALL)
SELECT customer_id, as_of, coalesce(views, 0)::INTEGER AS loan_page_visits, coalesce(calc, 0)::INTEGER AS loan_calculator_usage,
  (coalesce(dwell, 0) // 60)::INTEGER AS time_on_loan_pages, (o.as_of IS NOT NULL)::INTEGER AS application_started_not_completed,
  coalesce((epoch_us(as_of::TIMESTAMP) - epoch_us(last_view)) // 86400000000, 30)::INTEGER AS last_visit_days_ago,
  coalesce(income, 0)::BIGINT AS income, coalesce(spend, 0)::BIGINT AS spend
FROM p CROSS JOIN m LEFT JOIN a USING (customer_id, as_of) LEFT JOIN o USING (customer_id, as_of) LEFT JOIN c USING (customer_id, as_of)"""

APPLICATION_JOURNEYS_SQL = """
WITH e AS (
  SELECT customer_id, product, event_type, event_ts FROM page_events
  WHERE customer_id IS NOT NULL AND product IS NOT NULL
    AND event_type IN ('page_view', 'calculator_use', 'application_start', 'application_submit')),
s1 AS (SELECT customer_id, product, min(event_ts) AS t, NULL::TIMESTAMP AS before FROM e WHERE event_type = 'page_view' GROUP BY ALL),
s2 AS (SELECT customer_id, product, min(event_ts) AS t, s1.t AS before FROM s1 JOIN e USING (customer_id, product)
  WHERE event_type = 'calculator_use' AND event_ts >= s1.t GROUP BY customer_id, product, s1.t),
s3 AS (SELECT customer_id, product, min(event_ts) AS t, s2.t AS before FROM s2 JOIN e USING (customer_id, product)
  WHERE event_type = 'application_start' AND event_ts >= s2.t GROUP BY customer_id, product, s2.t),
s4 AS (SELECT customer_id, product, min(event_ts) AS t, s3.t AS before FROM s3 JOIN e USING (customer_id, product)
  WHERE event_type = 'application_submit' AND event_ts >= s3.t GROUP BY customer_id, product, s3.t),
s AS (SELECT 1 AS step, * FROM s1 UNION ALL SELECT 2, * FROM s2 UNION ALL SELECT 3, * FROM s3 UNION ALL SELECT 4, * FROM s4),
k AS (SELECT * FROM (SELECT DISTINCT product FROM e),
  (VALUES (1, 'page_view'), (2, 'calculator_use'), (3, 'application_start'), (4, 'application_submit')) v(step, event_type))
SELECT k.product, k.step, k.event_type, count(s.t)::BIGINT AS customers,
  median(epoch_us(s.t) - epoch_us(s.before)) / 3600000000.0::DOUBLE AS median_hours
FROM k LEFT JOIN s ON s.product = k.product AND s.step = k.step GROUP BY ALL"""

LEDGER_SPEND_VELOCITY_SQL = """
WITH t AS (SELECT DISTINCT * FROM upi_txns WHERE status = 'SUCCESS' AND amount > 0),
c AS (
  SELECT customer_id, ((year(txn_ts) - 2026) * 12 + month(txn_ts) - 6)::INTEGER AS month, amount AS credit_amount, txn_ts AS credited
  FROM t WHERE direction = 'CR' AND txn_ts >= TIMESTAMP '2026-07-01' AND txn_ts < TIMESTAMP '2027-01-01'
  QUALIFY row_number() OVER (PARTITION BY customer_id, year(txn_ts), month(txn_ts) ORDER BY amount DESC, txn_ts, txn_id) = 1),
d AS (
  SELECT c.*, t.txn_ts, t.amount, sum(t.amount) OVER (PARTITION BY c.customer_id, c.month ORDER BY t.txn_ts) AS so_far
  FROM c LEFT JOIN t ON t.customer_id = c.customer_id AND t.direction = 'DR' AND t.txn_ts > c.credited)
SELECT customer_id, month, credit_amount, day(credited)::INTEGER AS credit_day,
  least(coalesce(sum(amount) FILTER (txn_ts <= credited + INTERVAL 72 HOUR), 0)::DOUBLE / credit_amount, 1.0::DOUBLE) AS pct_spent_within_3_days,
  least(greatest(coalesce((epoch_us(min(txn_ts) FILTER (so_far >= credit_amount)) - epoch_us(credited)) // 86400000000, 28), 1), 28)::INTEGER
    AS days_to_depletion
FROM d GROUP BY customer_id, month, credit_amount, credited"""

_AMOUNT_COLUMNS = ",\n    ".join(f"coalesce(m.{name}, 0)::BIGINT AS {name}" for name, _ in E.AMOUNTS)
_AMOUNT_SUMS = ",\n  ".join(f"coalesce(sum(amount) FILTER (category = '{c}'), 0) // 6 AS {name}" for name, c in E.AMOUNTS)
_EVENT_FLAGS = ",\n    ".join(f"coalesce(list_contains(v.events, '{event}'), false)::INTEGER AS {flag}"
                              for (flag, _), (event, _) in zip(LIFE_EVENT_POINTS, G.LEDGER_EVENT_POINTS))

SCORE_LEADS_FROM_FEEDS_SQL = f"""
WITH clicks AS ({CLICKSTREAM_INTENT_FEATURES_SQL}),
v AS ({DETECT_LIFE_EVENTS_SQL}),
m AS (WITH {SERIES_CTE} SELECT customer_id, {_AMOUNT_SUMS} FROM series GROUP BY customer_id),
""" + SCORED_CTE.replace("p AS (SELECT DISTINCT * FROM prospects)", f"""
p AS (SELECT x.* REPLACE (clicks.loan_page_visits AS loan_page_visits, clicks.loan_calculator_usage AS loan_calculator_usage,
    clicks.time_on_loan_pages AS time_on_loan_pages, clicks.last_visit_days_ago AS last_visit_days_ago,
    clicks.application_started_not_completed AS application_started_not_completed,
    {_AMOUNT_COLUMNS},
    {_EVENT_FLAGS})
  FROM (SELECT DISTINCT * FROM prospects) x JOIN clicks USING (customer_id) LEFT JOIN v USING (customer_id) LEFT JOIN m USING (customer_id))""") + """
SELECT customer_id, intent_score, capacity_score, propensity_score, composite_score, rag_status FROM leads"""
