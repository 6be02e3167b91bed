"""Cleaning of the prospect snapshot.

The snapshot may deliver a customer's row more than once, always as an
exact copy. Copies are removed with ``distinct()``: a hash aggregate keyed by
the row, with a map-side combine. Row-local jobs compute on the rows as
delivered and remove copies from their (narrow) output, so the shuffle
carries only the output columns; jobs that need the population (ranks,
counts) remove copies first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..policy import DEFAULT_POLICY, SPEND_CATEGORIES, ScoringPolicy

KEY = "customer_id"


def distinct_customers(df: DataFrame) -> DataFrame:
    """One row per ``customer_id``; repeated rows are exact copies, so a
    hash-based ``distinct`` over the row removes them."""
    return df.distinct()


def apply_scoring_defaults(df: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Fill the five optional scoring inputs, zero-fill money columns and
    turn a null viewed product into the text ``None``. Other values,
    including text case and padding, are kept."""
    fills: dict[str, Column] = {
        "pct_income_spent_within_3_days": F.coalesce(
            F.col("pct_income_spent_within_3_days"), F.lit(policy.default_pct_spent_3_days)),
        "days_to_balance_depletion": F.coalesce(
            F.col("days_to_balance_depletion"), F.lit(policy.default_depletion_days)),
        "credit_bureau_available": F.coalesce(
            F.col("credit_bureau_available"), F.lit(policy.default_bureau_available)),
        "months_of_data_available": F.coalesce(
            F.col("months_of_data_available"), F.lit(policy.default_months_of_data)),
        "account_tenure_years": F.coalesce(
            F.col("account_tenure_years"), F.lit(policy.default_tenure_years)),
        "products_viewed": F.coalesce(F.col("products_viewed"), F.lit("None")),
    }
    for c in ["salary_credits", "other_income_credits", "total_emi_burden"] + \
            [f"upi_{c}" for c in SPEND_CATEGORIES]:
        fills[c] = F.coalesce(F.col(c), F.lit(0).cast("long"))
    # Keep declared types and column order.
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[fills[c].cast(types[c]).alias(c) if c in fills else F.col(c)
                       for c in df.columns])


def recommended_product(policy: ScoringPolicy = DEFAULT_POLICY) -> Column:
    """The viewed product, or the default product when none was viewed."""
    viewed = F.col("products_viewed")
    return F.when(viewed.isNull() | (viewed == F.lit("None")),
                  F.lit(policy.default_product)).otherwise(viewed)


def intent_signal() -> Column:
    """Behavioural stand-in for a model's conversion probability: any
    orderable value works, because only its population rank is used."""
    return (F.lit(3) * F.col("loan_page_visits") + F.lit(10) * F.col("loan_calculator_usage")
            + F.col("time_on_loan_pages") + F.lit(15) * F.col("application_started_not_completed")
            - F.col("last_visit_days_ago")).cast("long")
