"""UPI ledger operators: the six-month series and what is derived from it.

The ledger is the largest input and one business account may hold a large
share of it, so every per-customer figure is a hash aggregate (partial sums
map-side, then a small shuffle) rather than a window over a customer's rows.
Per-month values are conditional sums in the same aggregate, which also
zero-fills months without postings.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import clip, round_exact
from ..functions.text import strip_whitespace
from ..policy import DEFAULT_POLICY, ScoringPolicy

WINDOW_START = _dt.datetime(2026, 7, 1)
WINDOW_MONTHS = 6
INCOME_CATEGORIES = ("salary", "other_income")

# Life events detected in the ledger with their propensity points.
LEDGER_EVENT_POINTS = (
    ("salary_hike", 30),
    ("new_rent", 20),
    ("education_increase", 20),
    ("medical_spike", 15),
    ("marriage", 25),
    ("investment_maturity", 10),
    ("insurance_lapse", 20),
)


def _window_end(start: _dt.datetime, months: int) -> _dt.datetime:
    y, m = divmod(start.month - 1 + months, 12)
    return start.replace(year=start.year + y, month=m + 1)


def normalize_category(c: Column) -> Column:
    """Trim white space, lower-case and turn spaces into underscores."""
    return F.translate(F.lower(strip_whitespace(c)), " ", "_")


def month_index(ts: Column, start: _dt.datetime = WINDOW_START) -> Column:
    """1 for the window's first calendar month, 2 for the next, ..."""
    return ((F.year(ts) - F.lit(start.year)) * 12 + F.month(ts) - F.lit(start.month) + 1)


def clean_postings(txns: DataFrame, start: _dt.datetime = WINDOW_START,
                   months: int = WINDOW_MONTHS) -> DataFrame:
    """Successful postings with an amount and a category inside the window,
    with normalized category and month index. Copies are not removed here."""
    end = _window_end(start, months)
    return (txns.where((F.col("status") == "SUCCESS") & F.col("amount").isNotNull()
                       & F.col("category").isNotNull()
                       & (F.col("txn_ts") >= F.lit(start).cast("timestamp_ntz"))
                       & (F.col("txn_ts") < F.lit(end).cast("timestamp_ntz")))
                .select("txn_id", "customer_id",
                        month_index(F.col("txn_ts"), start).cast("int").alias("month"),
                        normalize_category(F.col("category")).alias("category"),
                        "amount"))


def monthly_spend_series(txns: DataFrame, start: _dt.datetime = WINDOW_START,
                         months: int = WINDOW_MONTHS, tasks: int | None = None) -> DataFrame:
    """One row per (customer, month, category): amount and posting count.
    A ``txn_id`` delivered more than once counts once: copies are identical,
    so they are filtered like the original and removed by a hash-based
    ``distinct`` over the few cleaned columns, after the scan's pushed-down
    filters.

    Copies are few, so postings are dealt to ``tasks`` tasks before they are
    compared: a scan that looked for copies would hold all its rows."""
    postings = clean_postings(txns, start, months)
    by_posting = postings.columns if tasks is None else [tasks, *postings.columns]
    postings = postings.repartition(*by_posting).distinct()
    return (postings.groupBy("customer_id", "month", "category")
            .agg(F.sum("amount").cast("long").alias("amount"),
                 F.count(F.lit(1)).cast("long").alias("txn_count")))


def monthly_category_sums(series: DataFrame, categories, months: int = WINDOW_MONTHS) -> DataFrame:
    """Per customer, ``<category>_m<k>`` for every listed category and month
    (0 where absent): one aggregate, zero-filled."""
    aggs = [F.expr(f"CAST(sum(CASE WHEN category = '{c}' AND month = {m} THEN amount "
                   f"ELSE 0L END) AS BIGINT)").alias(f"{c}_m{m}")
            for c in categories for m in range(1, months + 1)]
    return series.groupBy("customer_id").agg(*aggs)


def income_trend(series: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """Six monthly incomes per customer in the series, zero-filled."""
    wide = monthly_category_sums(series, INCOME_CATEGORIES, months)
    rows = F.array(*[F.struct(F.lit(m).cast("int").alias("month"),
                              F.col(f"salary_m{m}").alias("salary"),
                              F.col(f"other_income_m{m}").alias("other_income"))
                     for m in range(1, months + 1)])
    return (wide.select("customer_id", F.explode(rows).alias("r"))
            .select("customer_id", "r.month", "r.salary", "r.other_income",
                    (F.col("r.salary") + F.col("r.other_income")).alias("income")))


FEATURE_CATEGORIES = ("salary", "other_income", "emi_payments", "loan_repayments",
                      "food_dining", "groceries", "rent", "utility_bills", "medical")


def monthly_features(customers: DataFrame, series: DataFrame,
                     months: int = WINDOW_MONTHS) -> DataFrame:
    """Income estimate and method, regularity, FOIR and disposable income
    per customer, from the zero-filled series. Both sides are keyed by
    ``customer_id``, so the join reuses their hash partitioning."""
    wide = monthly_category_sums(series, FEATURE_CATEGORIES, months)
    joined = customers.select("customer_id", "employment_type", "total_emi_burden") \
        .join(wide, "customer_id", "left")
    salaried = F.coalesce(F.col("employment_type") == F.lit("Salaried"), F.lit(False))
    n = float(months)

    def monthly(cat: str, m: int) -> Column:
        return F.coalesce(F.col(f"{cat}_m{m}"), F.lit(0)).cast("double")

    incomes = [F.when(salaried, monthly("salary", m)).otherwise(monthly("other_income", m))
               for m in range(1, months + 1)]
    joined = joined.withColumn("_incomes", F.array(*incomes))
    mean = F.aggregate("_incomes", F.lit(0.0), lambda acc, x: acc + x) / F.lit(n)
    joined = joined.withColumn("_mean", mean)
    var = F.aggregate("_incomes", F.lit(0.0),
                      lambda acc, x: acc + (x - F.col("_mean")) * (x - F.col("_mean"))) / F.lit(n)
    emi_total = sum_of([monthly(c, m) for c in ("emi_payments", "loan_repayments")
                        for m in range(1, months + 1)])
    need_total = sum_of([monthly(c, m)
                         for c in ("food_dining", "groceries", "rent", "utility_bills", "medical")
                         for m in range(1, months + 1)])
    joined = joined.withColumns({
        "_std": F.sqrt(var),
        "_emis": emi_total / F.lit(n)
        + F.coalesce(F.col("total_emi_burden"), F.lit(0)).cast("double"),
        "_needs": need_total / F.lit(n),
    })
    has_income = F.col("_mean") > 0
    foir = round_exact(F.try_divide(F.col("_emis"), F.col("_mean")) * F.lit(100.0), 1)
    return joined.select(
        "customer_id",
        F.col("_mean").alias("estimated_monthly_income"),
        F.when(salaried, F.lit("salary")).otherwise(F.lit("credits")).alias("income_method"),
        F.when(has_income, clip(F.lit(1.0) - F.try_divide(F.col("_std"), F.col("_mean")),
                                0.0, 1.0)).otherwise(F.lit(0.0)).alias("income_regularity_score"),
        F.when(has_income, foir).otherwise(F.lit(0.0)).alias("foir"),
        (F.col("_mean") - F.col("_needs") - F.col("_emis")).alias("disposable_income"))


INSTALMENT_CATEGORIES = ("emi_payments", "loan_repayments")


def debt_exposure(customers: DataFrame, series: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """Monthly instalments that each customer pays from the account against
    those that the credit bureau reports.

    ``elsewhere`` is what must be paid from other accounts, ``unreported`` what
    the bureau does not know of; both are null where it reports nothing. The
    larger of the two sides is the exposure, also as a percentage of income.
    """
    paid = (series.where(F.col("category").isin(*INSTALMENT_CATEGORIES))
            .groupBy("customer_id").agg((F.sum("amount") / F.lit(float(months))).alias("_paid")))
    income = monthly_features(customers, series, months).select("customer_id", "estimated_monthly_income")
    known = F.coalesce(F.col("credit_bureau_available"), F.lit(1)) != 0
    rows = (customers.select("customer_id", F.when(known, F.col("total_emi_burden")).alias("reported"))
            .join(paid, "customer_id", "left").join(income, "customer_id")
            .withColumn("paid", F.coalesce("_paid", F.lit(0.0))))
    gap = F.col("reported") - F.col("paid")
    rows = rows.withColumns({
        "elsewhere": F.when(gap.isNotNull(), F.greatest(gap, F.lit(0.0))),
        "unreported": F.when(gap.isNotNull(), F.greatest(-gap, F.lit(0.0))),
        "exposure": F.greatest(F.col("paid"), F.col("reported").cast("double"))})
    share = F.try_divide(F.lit(100.0) * F.col("exposure"), F.col("estimated_monthly_income"))
    return rows.select("customer_id", "paid", "reported", "elsewhere", "unreported", "exposure", share.alias("exposure_pct"))


def sum_of(cols) -> Column:
    total = None
    for c in cols:
        total = c if total is None else total + c
    return total


EVENT_CATEGORIES = ("salary", "rent", "education", "medical", "shopping",
                    "investments_sip", "insurance_premium")


def detect_life_events(series: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Seven life events from the first three months against the last three,
    with the capped propensity score and the events sorted by name. Amounts
    are compared as whole rupees, so a rise of exactly 10% counts."""
    wide = monthly_category_sums(series, EVENT_CATEGORIES, WINDOW_MONTHS)

    def a(cat: str) -> Column:
        return sum_of([F.col(f"{cat}_m{m}") for m in (1, 2, 3)])

    def b(cat: str) -> Column:
        return sum_of([F.col(f"{cat}_m{m}") for m in (4, 5, 6)])

    def spike(cat: str) -> Column:
        # Three times the monthly mean of three months is their sum.
        return (a(cat) > 0) & (F.greatest(*[F.col(f"{cat}_m{m}") for m in (4, 5, 6)]) >= a(cat))

    events = {
        "salary_hike": (a("salary") > 0) & (10 * b("salary") >= 11 * a("salary")),
        "new_rent": (a("rent") == 0) & (b("rent") > 0),
        "education_increase": (a("education") > 0) & (2 * b("education") >= 3 * a("education")),
        "medical_spike": spike("medical"),
        "marriage": spike("shopping"),
        "investment_maturity": (a("investments_sip") > 0) & (b("investments_sip") == 0),
        "insurance_lapse": (a("insurance_premium") > 0) & (b("insurance_premium") == 0),
    }
    flagged = F.array(*[F.when(events[name], F.lit(name)) for name, _ in LEDGER_EVENT_POINTS])
    points = sum_of([F.when(events[name], F.lit(pts)).otherwise(F.lit(0))
                     for name, pts in LEDGER_EVENT_POINTS])
    return wide.select(
        "customer_id",
        F.least(points, F.lit(policy.propensity_cap)).cast("int").alias("propensity_score"),
        F.array_sort(F.filter(flagged, lambda e: e.isNotNull())).alias("events"))


def ledger_quality_report(txns: DataFrame, start: _dt.datetime = WINDOW_START,
                          months: int = WINDOW_MONTHS) -> DataFrame:
    """Six data-quality counts over the ledger as delivered. One shuffle by
    ``txn_id`` counts copies and the per-row checks together."""
    end = _window_end(start, months)
    cat = F.col("category")
    per_id = txns.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(cat.isNull()).alias("null_category"),
        F.count_if(cat.isNotNull() & (cat != normalize_category(cat))).alias("unnormalized_category"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(~F.coalesce(F.col("status") == "SUCCESS", F.lit(False))).alias("not_success"),
        F.count_if((F.col("txn_ts") < F.lit(start).cast("timestamp_ntz"))
                   | (F.col("txn_ts") >= F.lit(end).cast("timestamp_ntz"))).alias("out_of_window"))
    checks = ["null_category", "unnormalized_category", "null_amount", "not_success",
              "out_of_window"]
    totals = per_id.agg((F.sum("rows") - F.count(F.lit(1))).cast("long").alias("repeated"),
                        *[F.sum(c).cast("long").alias(c) for c in checks])
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).alias("rows"))
        for c in ["repeated"] + checks])).alias("r"))
    return stacked.select("r.check", "r.rows")


def delay_days(received: str, happened: str) -> Column:
    micros = F.expr(f"timestampdiff(MICROSECOND, {happened}, {received})")
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def late_arrival_profile(txns: DataFrame, events: DataFrame) -> DataFrame:
    """Rows per whole day of arrival delay, per source; copies count once."""
    ledger = txns.select(F.col("txn_id").alias("id"), F.lit("upi_txns").alias("source"),
                         delay_days("posted_at", "txn_ts").alias("delay_days")).distinct()
    clicks = events.select(F.col("event_id").alias("id"), F.lit("page_events").alias("source"),
                           delay_days("received_at", "event_ts").alias("delay_days")).distinct()
    return (ledger.unionByName(clicks).where(F.col("delay_days").isNotNull())
            .groupBy("source", "delay_days").agg(F.count(F.lit(1)).cast("long").alias("rows")))


def key_alignment(prospects: DataFrame, txns: DataFrame) -> DataFrame:
    """Missing, extra and repeated keys between the snapshot and the ledger.

    All four checks are aggregates keyed by ``customer_id`` (or ``txn_id``)
    and one full outer join of two per-customer tables.
    """
    p = prospects.groupBy("customer_id").agg(F.count(F.lit(1)).cast("long").alias("p_rows"))
    per_txn = txns.groupBy("txn_id", "customer_id").agg(F.count(F.lit(1)).alias("copies"))
    ledger = per_txn.groupBy("customer_id").agg(
        F.count_if(F.col("copies") > 1).cast("long").alias("repeated_txns"))
    both = p.join(ledger.withColumn("_in_ledger", F.lit(True)), "customer_id", "full_outer")
    issues = F.array(
        F.when(F.col("_in_ledger").isNull(), F.struct(F.lit("no_ledger").alias("issue"),
                                                       F.lit(1).cast("long").alias("count"))),
        F.when(F.col("p_rows").isNull(), F.struct(F.lit("no_prospect").alias("issue"),
                                                   F.lit(1).cast("long").alias("count"))),
        F.when(F.col("p_rows") > 1, F.struct(F.lit("repeated_prospect").alias("issue"),
                                             F.col("p_rows").alias("count"))),
        F.when(F.col("repeated_txns") > 0, F.struct(F.lit("repeated_txn").alias("issue"),
                                                    F.col("repeated_txns").alias("count"))))
    return (both.select("customer_id", F.explode(F.filter(issues, lambda x: x.isNotNull()))
                        .alias("i"))
            .select("customer_id", "i.issue", "i.count"))
