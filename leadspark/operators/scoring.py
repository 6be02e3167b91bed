"""Row-local lead scoring rules.

Each rule is a ``DataFrame -> DataFrame`` transformation that adds columns
built only from built-in expressions, so a chain of them compiles to one
whole-stage-codegen projection with no shuffle. Rules are written as Spark
SQL expression text: one parsed expression per column keeps the driver's
planning cost flat. The order of arithmetic follows the scoring
specification exactly, because it decides the last bit of each double and
therefore how a value rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import _d, clip_sql, round_exact_sql, round_scaled_sql, sql_sum
from ..policy import (DEFAULT_POLICY, EMI, INVEST, LUXURY, NEEDS, WANTS,
                      ScoringPolicy)

INCOME_SQL = ("(CASE WHEN employment_type = 'Salaried' THEN salary_credits "
              "ELSE other_income_credits END)")
HAS_INCOME_SQL = f"coalesce({INCOME_SQL} > 0, false)"


def _upi_sum_sql(names) -> str:
    return sql_sum([f"coalesce(upi_{c}, 0L)" for c in names])


def _exprs(mapping: dict[str, str]) -> dict[str, Column]:
    return {k: F.expr(v) for k, v in mapping.items()}


def income_col() -> Column:
    """Salary credits for exactly ``Salaried`` customers, else other credits.

    The comparison is exact: ``salaried`` and ``Salaried `` are not salaried.
    A null chosen value stays null.
    """
    return F.expr(INCOME_SQL)


def monthly_income(df: DataFrame) -> DataFrame:
    """Add ``monthly_income`` and ``income_type`` (salary or other)."""
    return df.withColumns(_exprs({
        "monthly_income": INCOME_SQL,
        "income_type": "CASE WHEN coalesce(employment_type = 'Salaried', false) "
                       "THEN 'salary' ELSE 'other' END",
    }))


CASH_FLOW_TEMPS = ("_income", "_need", "_want", "_invest", "_has_income",
                   "_r_need", "_r_want", "_r_retained", "_r_invest")


def _cash_flow_levels() -> list[dict[str, str]]:
    need = sql_sum([_upi_sum_sql(NEEDS), _upi_sum_sql(EMI), "coalesce(total_emi_burden, 0L)"])
    retained = "(_income - _need - _want)"

    def when_income(x: str) -> str:
        return f"CASE WHEN _has_income THEN {x} ELSE 0.0D END"

    return [
        {"_income": f"CAST({INCOME_SQL} AS DOUBLE)",
         "_need": f"CAST({need} AS DOUBLE)",
         "_want": f"CAST({sql_sum([_upi_sum_sql(WANTS), _upi_sum_sql(LUXURY)])} AS DOUBLE)",
         "_invest": f"CAST({_upi_sum_sql(INVEST)} AS DOUBLE)",
         "_has_income": HAS_INCOME_SQL},
        # Clipped ratios are materialized first: the exact rounding reads its
        # input many times, and an attribute keeps the generated code small.
        {"_r_need": clip_sql("try_divide(_need, _income)", 0.0, 5.0),
         "_r_want": clip_sql("try_divide(_want, _income)", 0.0, 5.0),
         "_r_retained": clip_sql(f"try_divide({retained}, _income)", -5.0, 1.0),
         "_r_invest": clip_sql("try_divide(_invest, _income)", 0.0, 1.0)},
        {"monthly_income_estimate": when_income("_income"),
         "need_amount": when_income("_need"),
         "want_amount": when_income("_want"),
         "retained_amount": when_income(retained),
         "need_ratio": when_income(round_exact_sql("_r_need", 4)),
         "want_ratio": when_income(round_exact_sql("_r_want", 4)),
         "retained_income_ratio": when_income(round_exact_sql("_r_retained", 4)),
         "active_savings_ratio": when_income(round_exact_sql("_r_invest", 4))},
    ]


def _apply_levels(df: DataFrame, levels: list[dict[str, str]], temps=()) -> DataFrame:
    for level in levels:
        df = df.withColumns(_exprs(level))
    return df.drop(*temps) if temps else df


def cash_flow_segments(df: DataFrame) -> DataFrame:
    """Add income, need/want/retained amounts and four clipped ratios.

    Without positive income every output is 0.0. Spend and bureau
    instalments that are null count as 0. Ratios are rounded to 4 decimals
    by correctly rounding the exact binary value.
    """
    return _apply_levels(df, _cash_flow_levels(), CASH_FLOW_TEMPS)


def _discipline_levels(policy: ScoringPolicy) -> list[dict[str, str]]:
    pct = (f"coalesce(CAST(pct_income_spent_within_3_days AS DOUBLE), "
           f"{_d(policy.default_pct_spent_3_days)})")
    days = (f"coalesce(CAST(days_to_balance_depletion AS DOUBLE), "
            f"{_d(policy.default_depletion_days)})")
    velocity = f"((1.0D - {pct}) * 100.0D)"
    depletion = clip_sql(f"{days} / {_d(policy.depletion_full_marks_days)} * 100.0D", 0.0, 100.0)
    raw = clip_sql(f"{_d(policy.discipline_spend_weight)} * {velocity} + "
                   f"{_d(policy.discipline_depletion_weight)} * {depletion}", 0.0, 100.0)
    return [{"discipline_raw": raw},
            {"discipline_score": round_scaled_sql("discipline_raw", 1)}]


def discipline_score(df: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``discipline_raw`` (0-100) and ``discipline_score`` (1 decimal).

    Disciplined customers spend a small share of income in the first three
    days and keep a balance for long. The salary day plays no part.
    """
    return _apply_levels(df, _discipline_levels(policy))


CONFIDENCE_FLAGS = ("has_income", "has_spend", "has_bureau", "has_history", "has_tenure")


def _confidence_levels(policy: ScoringPolicy) -> list[dict[str, str]]:
    points = sql_sum([f"CAST({k} AS INT)" for k in CONFIDENCE_FLAGS])
    return [
        {"has_income": HAS_INCOME_SQL,
         "has_spend": f"{sql_sum([_upi_sum_sql(NEEDS), _upi_sum_sql(WANTS)])} > 0",
         "has_bureau": f"coalesce(credit_bureau_available, {policy.default_bureau_available}) != 0",
         "has_history": f"coalesce(months_of_data_available, {policy.default_months_of_data}) "
                        f">= {policy.history_months_needed}",
         "has_tenure": f"coalesce(account_tenure_years, {policy.default_tenure_years}) "
                       f">= {policy.tenure_years_needed}"},
        {"_points": points},
        {"data_completeness_score": "CAST(_points * 20 AS DOUBLE)",
         "confidence_level": "CASE WHEN _points >= 4 THEN 'High' WHEN _points >= 2 THEN 'Medium' "
                             "ELSE 'Low' END"},
    ]


def data_confidence(df: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add one flag per available data source, the completeness score and the
    High / Medium / Low confidence level."""
    return _apply_levels(df, _confidence_levels(policy), ("_points",))


def _capacity_levels(policy: ScoringPolicy) -> list[dict[str, str]]:
    base = f"((retained_income_ratio / {_d(policy.retained_full_marks)}) * 100.0D)"
    blended = (f"{_d(policy.capacity_retained_weight)} * {base} + "
               f"{_d(policy.capacity_discipline_weight)} * discipline_raw")
    raw = f"CASE WHEN {HAS_INCOME_SQL} THEN {clip_sql(blended, 0.0, 100.0)} ELSE 0.0D END"
    return [{"capacity_raw": raw}, {"capacity_score": round_scaled_sql("capacity_raw", 1)}]


def capacity_score(df: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``capacity_raw`` and ``capacity_score`` (1 decimal).

    Needs ``retained_income_ratio`` (rounded, from :func:`cash_flow_segments`)
    and ``discipline_raw`` (unrounded); adds them when absent. The retained
    term is not capped before the blend.
    """
    columns = set(df.columns)
    if "retained_income_ratio" not in columns:
        df = cash_flow_segments(df)
    if "discipline_raw" not in columns:
        df = discipline_score(df, policy)
    return _apply_levels(df, _capacity_levels(policy))


def _propensity_levels(policy: ScoringPolicy) -> list[dict[str, str]]:
    points = sql_sum([f"(CASE WHEN coalesce({flag}, 0) != 0 THEN {pts} ELSE 0 END)"
                      for flag, pts in policy.life_event_points])
    count = sql_sum([f"(CASE WHEN coalesce({flag}, 0) != 0 THEN 1 ELSE 0 END)"
                     for flag, _ in policy.life_event_points])
    return [{"propensity_score": f"CAST(least({points}, {policy.propensity_cap}) AS INT)",
             "event_count": f"CAST({count} AS INT)"}]


def propensity_score(df: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``propensity_score`` (points for flagged life events, capped) and
    ``event_count``. Null flags count as not set."""
    return _apply_levels(df, _propensity_levels(policy))


def composite_score(df: DataFrame, intent: str = "intent_raw",
                    capacity: str = "capacity_raw", propensity: str = "propensity_score",
                    policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add the unrounded ``composite_raw`` blend of the three scores."""
    blend = (f"{_d(policy.intent_weight)} * `{intent}` + {_d(policy.capacity_weight)} * "
             f"`{capacity}` + {_d(policy.propensity_weight)} * `{propensity}`")
    return df.withColumn("composite_raw", F.expr(blend))


def tier_sql(score: str, policy: ScoringPolicy = DEFAULT_POLICY) -> str:
    return (f"CASE WHEN {score} >= {_d(policy.hot_threshold)} THEN 'Hot' "
            f"WHEN {score} >= {_d(policy.warm_threshold)} THEN 'Warm' ELSE 'Cold' END")


def tier_col(score: Column, policy: ScoringPolicy = DEFAULT_POLICY) -> Column:
    """Hot / Warm / Cold with inclusive lower bounds."""
    return (F.when(score >= F.lit(policy.hot_threshold), F.lit("Hot"))
            .when(score >= F.lit(policy.warm_threshold), F.lit("Warm"))
            .otherwise(F.lit("Cold")))


def lead_tier(df: DataFrame, score: str = "composite_raw",
              policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``rag_status`` from an unrounded score."""
    return df.withColumn("rag_status", F.expr(tier_sql(f"`{score}`", policy)))


def row_scores(df: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """All row-local scores: ratios, discipline, confidence, capacity and
    propensity. Needs no other row, so it also runs on a stream. The rules'
    columns are added level by level, each level in one projection."""
    cash, disc, conf = (_cash_flow_levels(), _discipline_levels(policy),
                        _confidence_levels(policy))
    cap, prop = _capacity_levels(policy), _propensity_levels(policy)
    levels = [
        {**cash[0], **disc[0], **conf[0], **prop[0]},
        {**cash[1], **disc[1], **conf[1]},
        {**cash[2], **conf[2]},
        cap[0],
        cap[1],
    ]
    return _apply_levels(df, levels, CASH_FLOW_TEMPS + ("_points",))


def low_discipline_flag(df: DataFrame) -> DataFrame:
    """Recompute the red flag for income spent at once with a balance that
    runs out fast; null inputs give 0. Compare with the stored flag."""
    return df.withColumns(_exprs({
        "flag": "CAST(coalesce(pct_income_spent_within_3_days > 0.6D AND "
                "days_to_balance_depletion <= 6, false) AS INT)",
        "stored_flag": "low_financial_discipline_flag",
    })).withColumn("mismatch", F.expr("NOT (flag <=> stored_flag)"))


def spend_velocity_estimate(df: DataFrame) -> DataFrame:
    """Estimate the share of income spent in three days and the days until
    the balance runs out from discretionary spend."""
    discretionary = _upi_sum_sql(("food_dining", "shopping", "entertainment", "travel"))
    ratio = (f"CAST({discretionary} AS DOUBLE) / "
             f"CAST(greatest(coalesce({INCOME_SQL}, 0L), 1L) AS DOUBLE)")
    pct = clip_sql(f"0.12D + ({ratio}) * 0.85D", 0.02, 0.98)
    df = df.withColumn("est_pct", F.expr(round_scaled_sql(pct, 3)))
    days = clip_sql("rint(28.0D * (1.0D - est_pct))", 1.0, 28.0)
    return df.withColumn("est_days", F.expr(f"CAST({days} AS INT)"))


def conversion_prior(df: DataFrame) -> DataFrame:
    """Rule-based conversion probability: a baseline for the learned model.

    Behaviour and life-event boosts are summed in groups before they are
    added to the base rate, which fixes the rounding of the double result.
    """
    def flag(cond: str) -> str:
        return f"CAST(coalesce({cond}, false) AS DOUBLE)"

    intent_boost = (f"({flag('loan_calculator_usage > 0')} * 0.1D + "
                    f"{flag('application_started_not_completed = 1')} * 0.15D)")
    events = (f"({flag('salary_hike_detected = 1')} + {flag('new_rent_payment = 1')} + "
              f"{flag('marriage_indicators = 1')})")
    p = (f"0.01D + {intent_boost} + {events} * 0.05D + {flag('credit_score > 750')} * 0.02D + "
         f"{flag('credit_score < 600')} * -0.1D")
    return df.withColumn("prior", F.expr(f"{clip_sql(p, 0.0, 1.0)} + 0.0D"))


def normalize_employer(df: DataFrame) -> DataFrame:
    """Government occupations map to the government; otherwise self-employed
    to ``Self`` and gig workers to ``Freelance``; else the name is kept."""
    employer = ("CASE WHEN occupation = 'Government Employee' THEN 'Government of India' "
                "WHEN employment_type = 'Self-employed' THEN 'Self' "
                "WHEN employment_type = 'Gig/Freelance' THEN 'Freelance' ELSE employer_name END")
    return df.withColumn("employer", F.expr(employer)).withColumn(
        "changed", F.expr("NOT (employer <=> employer_name)"))
