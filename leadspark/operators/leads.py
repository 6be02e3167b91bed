"""Lead scoring and the per-lead views built on the scored table.

:func:`score_leads` is the flagship job: the intent score is the global
percentile of an intent value (a model probability or a stand-in signal),
and everything else is row-local. The views below take the scored table and
run on every row; compose with :func:`lookup_leads` for a few customers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_exact, round_scaled, zero_if_null
from ..policy import (CONTACT_WINDOWS, DEFAULT_CONTACT_WINDOW, DEFAULT_POLICY,
                      LISTED_LIFE_EVENTS, SPENDING_VIEW, VIEW_NEEDS, VIEW_WANTS,
                      ScoringPolicy)
from . import ranking, scoring
from .prospects import recommended_product

SCORE_COLUMNS = [
    "intent_score", "need_ratio", "want_ratio", "retained_income_ratio",
    "active_savings_ratio", "discipline_score", "data_completeness_score",
    "confidence_level", "capacity_score", "propensity_score", "composite_score",
    "rag_status",
]


def score_leads(df: DataFrame, intent, policy: ScoringPolicy = DEFAULT_POLICY,
                keep: list[str] | None = None, among: DataFrame | None = None) -> DataFrame:
    """Score every customer of ``df`` (one row per customer).

    ``intent`` is any orderable Column (a model probability or a signal), or
    a fitted intent model, whose positive-class probability is used; its
    population percentile with ties averaged becomes ``intent_score``.
    The tier is decided on the unrounded composite, then the scores are
    rounded to one decimal. Returns the columns in ``keep`` (default: all
    input columns), the twelve score columns, ``intent_value`` and the
    unrounded ``composite_raw``. ``among`` may hold the ``intent_value`` of
    every customer, so that ranks are counted without reading ``df``.
    """
    keep = list(df.columns) if keep is None else keep
    if not isinstance(intent, Column):
        from . import training
        had_features = "features" in df.columns
        if not had_features:
            df = df.withColumn("features", training.features_column())
        df = training.predict_proba(intent, df, "_intent_p")
        if not had_features:
            df = df.drop("features")
        intent = F.col("_intent_p")
    # Row-local scores come first, below the join with the rank table: a
    # later filter on the tier is then pushed down as a small expression
    # over the joined columns instead of the whole scoring arithmetic.
    base = df.withColumn("intent_value", intent).transform(scoring.row_scores, policy)
    ranked = ranking.with_average_rank(base, "intent_value", among)
    scored = (ranked.withColumn("intent_raw", ranking.percentile_col())
              .transform(scoring.composite_score, "intent_raw", "capacity_raw",
                         "propensity_score", policy)
              .transform(scoring.lead_tier, "composite_raw", policy))
    return scored.select(
        *keep,
        round_scaled("intent_raw", 1).alias("intent_score"),
        "need_ratio", "want_ratio", "retained_income_ratio", "active_savings_ratio",
        "discipline_score", "data_completeness_score", "confidence_level",
        "capacity_score", "propensity_score",
        round_scaled("composite_raw", 1).alias("composite_score"),
        "rag_status", "intent_value", "composite_raw")


# ---------------------------------------------------------------- filters

def filter_leads(df: DataFrame, status: str | None = None, loan_type: str | None = None,
                 city: str | None = None) -> DataFrame:
    """Case-insensitive equality filters on tier, viewed product and city.

    An empty value or ``all`` skips a filter. Padding is not trimmed. The
    tier filter compares against canonical tier names, so it can reach the
    Parquet scan of a table partitioned by tier.
    """
    out = df
    if status and status.lower() != "all":
        canonical = {t.lower(): t for t in ("Hot", "Warm", "Cold")}.get(status.lower())
        if canonical is not None:
            out = out.where(F.col("rag_status") == F.lit(canonical))
        else:
            out = out.where(F.lower("rag_status") == F.lit(status.lower()))
    if loan_type and loan_type.lower() != "all":
        out = out.where(F.lower("products_viewed") == F.lit(loan_type.lower()))
    if city and city.lower() != "all":
        out = out.where(F.lower("city") == F.lit(city.lower()))
    return out


# Largest request list that is broadcast, in ids.
LOOKUP_BROADCAST_MAX = 1_000_000


def lookup_leads(df: DataFrame, requested: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per requested id (column ``requested_id``) with ``found`` and
    the matching lead's columns; exact, case-sensitive matching. A repeated
    lead row yields one match.

    A request list of at most ``LOOKUP_BROADCAST_MAX`` ids (counted first)
    is broadcast to filter the leads map-side; a longer one is a shuffle
    join. The matches are then joined back to the list.
    """
    side = F.broadcast(requested) if requested.count() <= LOOKUP_BROADCAST_MAX else requested
    matched = (df.join(side, df[key] == side["requested_id"], "inner")
                 .distinct()
                 .withColumn("found", F.lit(True)))
    out = requested.join(matched.drop(key), "requested_id", "left")
    return out.withColumn("found", F.coalesce(F.col("found"), F.lit(False)))


def id_part(customer_id: str | Column, parts: int) -> Column:
    """Which of ``parts`` parts of a table stored by id holds a customer."""
    return F.pmod(F.xxhash64(customer_id), F.lit(parts)).cast("int")


def stored_by_id(df: DataFrame, parts: int) -> DataFrame:
    """``df`` laid out for lookups, to be written partitioned by ``id_part``:
    a file for each part, sorted by id."""
    return (df.withColumn("id_part", id_part("customer_id", parts))
            .repartition(parts, "id_part").sortWithinPartitions("id_part", "customer_id"))


def with_ids(df: DataFrame, ids: Iterable[str], parts: int) -> DataFrame:
    """The rows of a table stored by id that have one of ``ids``. Only the
    parts that can hold them are read, and there only matching row groups."""
    ids = sorted(set(ids))
    return df.where(F.col("id_part").isin([id_part(F.lit(i), parts) for i in ids]) & F.col("customer_id").isin(ids))


def default_offer(df: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY,
                  amount_col: str = "loan_amount_taken") -> DataFrame:
    """Default product, amount and confidence text of each lead."""
    amount = F.when(F.coalesce(F.col(amount_col), F.lit(0)) > 0, F.col(amount_col)) \
        .otherwise(F.lit(policy.default_offer_amount)).cast("long")
    confidence = F.concat(F.col("composite_raw").cast("long").cast("string"), F.lit("%"))
    return df.withColumns({
        "product": recommended_product(policy),
        "estimated_amount": amount,
        "confidence": confidence,
    })


def lead_list(df: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Columns of the lead list."""
    offer = default_offer(df, policy)
    return offer.select(
        "customer_id", "name", "city", "composite_score", "intent_score", "capacity_score",
        "propensity_score", "rag_status",
        F.col("product").alias("recommended_product"), "estimated_amount",
        F.lit("Pending").alias("status"), "composite_raw")


def sort_leads(df: DataFrame, by: str = "composite_score") -> list[Column]:
    """Sort order: column ``by`` descending, nulls last, then ``customer_id``."""
    if by not in df.columns:
        raise ValueError(f"unknown sort key {by!r}; use one of {df.columns}")
    return [F.col(by).desc_nulls_last(), F.col("customer_id").asc()]


def page_leads(df: DataFrame, by: str = "composite_score", page: int = 1,
               limit: int = 50) -> DataFrame:
    """One 1-based page of ``df`` sorted by ``by``. Planned as a top-k
    (``TakeOrderedAndProject``): each task keeps ``page*limit`` rows. To read on
    through many pages, use :func:`leads_after`."""
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be at least 1")
    order = sort_leads(df, by)
    top = df.orderBy(*order).offset((page - 1) * limit).limit(limit)
    w = Window.orderBy(*order)
    # The window runs over at most `limit` rows.
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def leads_after(df: DataFrame, last: Row | None, by: str = "composite_score", limit: int = 50) -> DataFrame:
    """The page after the row ``last`` (the last one of the page before, or None
    for the first page), sorted as in :func:`page_leads`.

    What stands before the page is filtered out, so each task keeps ``limit`` rows
    whatever the page. Leads that are added or dropped between two pages neither
    repeat nor skip others.
    """
    order = sort_leads(df, by)
    if last is not None:
        value, later = F.lit(last[by]).cast(df.schema[by].dataType), F.col("customer_id") > last["customer_id"]
        df = df.where((F.col(by) < value) | F.col(by).isNull() | ((F.col(by) == value) & later) if last[by] is not None
                      else F.col(by).isNull() & later)
    return df.orderBy(*order).limit(limit)


def top_hot_leads(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best Hot leads by unrounded composite, then id."""
    order = [F.col("composite_raw").desc(), F.col("customer_id").asc()]
    top = df.where(F.col("rag_status") == "Hot").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", "name", "composite_score")


# ---------------------------------------------------------------- lead detail

def life_events_array(policy_events=LISTED_LIFE_EVENTS) -> Column:
    """Ordered array of (event, icon, description) for flags equal to 1."""
    items = [F.when(F.col(flag) == 1, F.struct(F.lit(title).alias("event"),
                                               F.lit(icon).alias("icon"),
                                               F.lit(desc).alias("description")))
             for flag, title, icon, desc in policy_events]
    return F.filter(F.array(*items), lambda e: e.isNotNull())


def life_events(df: DataFrame) -> DataFrame:
    """One row per (customer, listed life event), positions in fixed order."""
    return (df.select("customer_id", F.posexplode(life_events_array()).alias("pos", "e"))
              .select("customer_id", (F.col("pos") + 1).cast("int").alias("position"),
                      F.col("e.event").alias("event")))


def income_analysis(df: DataFrame) -> DataFrame:
    """Income, expense breakdown, disposable income and FOIR per lead."""
    income = F.coalesce(scoring.income_col(), F.lit(0)).cast("long")
    salaried = F.coalesce(F.col("employment_type") == F.lit("Salaried"), F.lit(False))
    needs = sum_upi(VIEW_NEEDS)
    wants = sum_upi(VIEW_WANTS)
    emis = zero_if_null("total_emi_burden").cast("long")
    out = df.withColumns({
        "estimated_monthly_income": income,
        "income_type": F.when(salaried, F.lit("Salaried")).otherwise(F.lit("Business/Other")),
        "needs": needs, "wants": wants,
        "investments": zero_if_null("upi_investments_sip").cast("long"),
        "emis": emis,
    })
    out = out.withColumn("disposable_income",
                         F.col("estimated_monthly_income") - (F.col("needs") + F.col("emis")))
    foir = round_exact(F.try_divide(F.col("emis").cast("double"),
                                    F.col("estimated_monthly_income").cast("double"))
                       * F.lit(100.0), 1)
    return out.withColumn("foir", F.when(F.col("estimated_monthly_income") > 0, foir)
                          .otherwise(F.lit(0.0)))


def sum_upi(names) -> Column:
    total = None
    for n in names:
        c = zero_if_null(f"upi_{n}")
        total = c if total is None else total + c
    return total.cast("long")


def spending_ranking(df: DataFrame) -> DataFrame:
    """Six spend categories per lead ranked by amount, ties in listed order.
    Sorting a six-element array per row needs no shuffle."""
    items = [F.struct((-zero_if_null(c)).cast("long").alias("neg"), F.lit(i).alias("idx"),
                      F.lit(label).alias("category"), zero_if_null(c).cast("long").alias("amount"))
             for i, (c, label) in enumerate(SPENDING_VIEW)]
    ranked = df.select("customer_id", F.posexplode(F.array_sort(F.array(*items))).alias("pos", "s"))
    return ranked.select("customer_id", (F.col("pos") + 1).cast("int").alias("rank"),
                         F.col("s.category").alias("category"), F.col("s.amount").alias("amount"))


def contact_window_col() -> Column:
    """Best time to call from an exact occupation lookup, with a default."""
    lookup = F.create_map(*[F.lit(x) for pair in CONTACT_WINDOWS for x in pair])
    return F.coalesce(F.try_element_at(lookup, F.col("occupation")),
                      F.lit(DEFAULT_CONTACT_WINDOW))


def best_contact_time(df: DataFrame) -> DataFrame:
    return df.withColumn("best_contact_time", contact_window_col())


def uniform_draw(seed: int, key: str = "customer_id") -> Column:
    """A uniform value in [0, 1) from a 64-bit hash of the seed and key, so
    it never depends on row order or partitioning."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def contact_status(df: DataFrame, seed: int = 7) -> DataFrame:
    """Seeded contact status by tier: some Hot leads scheduled or contacted,
    some Warm contacted, the rest pending."""
    u = uniform_draw(seed)
    status = (F.when((F.col("rag_status") == "Hot") & (u < 0.35), F.lit("Scheduled"))
              .when((F.col("rag_status") == "Hot") & (u < 0.55), F.lit("Contacted"))
              .when((F.col("rag_status") == "Warm") & (u < 0.25), F.lit("Contacted"))
              .otherwise(F.lit("Pending")))
    return df.withColumn("contact_status", status)


def lead_profile(df: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Nested lead record per customer with eight sections."""
    offer = default_offer(df, policy)
    return offer.select(
        "customer_id",
        F.struct("customer_id", "name", "age", "gender", "city", "occupation",
                 F.col("employer_name").alias("employer"),
                 F.coalesce("account_tenure_years", F.lit(0)).alias("account_tenure")
                 ).alias("profile"),
        F.struct(F.col("composite_score").alias("composite"),
                 F.col("intent_score").alias("intent"),
                 F.col("capacity_score").alias("capacity"),
                 F.col("propensity_score").alias("propensity"),
                 "rag_status").alias("scores"),
        F.struct("app_login_frequency", "loan_page_visits",
                 F.col("loan_calculator_usage").alias("calculator_usage"),
                 (F.col("application_started_not_completed") != 0).alias("application_started")
                 ).alias("behavior"),
        life_events_array().alias("life_events"),
        F.struct(*[F.coalesce(c, F.lit(0.0)).alias(c) for c in
                   ("need_ratio", "want_ratio", "retained_income_ratio",
                    "active_savings_ratio")]).alias("cash_flow_segmentation"),
        F.struct(F.coalesce("discipline_score", F.lit(0.0)).alias("discipline_score"),
                 (F.coalesce("low_financial_discipline_flag", F.lit(0)) != 0)
                 .alias("low_financial_discipline_flag"),
                 F.coalesce("salary_credit_day_of_month", F.lit(0)).alias("salary_credit_day_of_month"),
                 F.coalesce("pct_income_spent_within_3_days", F.lit(0.0))
                 .alias("pct_income_spent_within_3_days"),
                 F.coalesce("days_to_balance_depletion", F.lit(0)).alias("days_to_balance_depletion")
                 ).alias("spend_discipline"),
        F.struct(F.coalesce("confidence_level", F.lit("Low")).alias("confidence_level"),
                 F.coalesce("data_completeness_score", F.lit(0.0)).alias("data_completeness_score"),
                 F.coalesce("months_of_data_available", F.lit(0)).alias("months_of_data_available"),
                 (F.coalesce("credit_bureau_available", F.lit(0)) != 0)
                 .alias("credit_bureau_available")).alias("data_quality"),
        F.struct("product", "estimated_amount", "confidence").alias("recommendation"),
    )
