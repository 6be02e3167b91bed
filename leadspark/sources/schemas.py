"""Declared schemas of the lead-scoring inputs.

Schemas are declared rather than inferred so that a snapshot with a missing
or retyped column is rejected before any work is done.
"""

from __future__ import annotations

from pyspark.sql import types as T

from ..policy import SPEND_CATEGORIES

_PROSPECT_FIELDS = (
    [("customer_id", T.StringType()), ("name", T.StringType()),
     ("age", T.IntegerType()), ("gender", T.StringType()),
     ("city", T.StringType()), ("occupation", T.StringType()),
     ("employer_name", T.StringType()), ("employment_type", T.StringType()),
     ("account_type", T.StringType()), ("account_tenure_years", T.IntegerType()),
     ("avg_monthly_balance", T.LongType()), ("salary_credits", T.LongType()),
     ("other_income_credits", T.LongType())]
    + [(f"upi_{c}", T.LongType()) for c in SPEND_CATEGORIES]
    + [("atm_withdrawals_count", T.IntegerType()),
       ("atm_withdrawals_amount", T.LongType()),
       ("salary_credit_day_of_month", T.IntegerType()),
       ("pct_income_spent_within_3_days", T.DoubleType()),
       ("days_to_balance_depletion", T.IntegerType()),
       ("low_financial_discipline_flag", T.IntegerType()),
       ("months_of_data_available", T.IntegerType()),
       ("credit_bureau_available", T.IntegerType()),
       ("salary_hike_detected", T.IntegerType()),
       ("new_rent_payment", T.IntegerType()),
       ("education_spend_increase", T.IntegerType()),
       ("medical_expenses_spike", T.IntegerType()),
       ("marriage_indicators", T.IntegerType()),
       ("investment_maturity", T.IntegerType()),
       ("vehicle_insurance_lapse", T.IntegerType()),
       ("app_login_frequency", T.StringType()),
       ("loan_page_visits", T.IntegerType()),
       ("loan_calculator_usage", T.IntegerType()),
       ("time_on_loan_pages", T.IntegerType()),
       ("application_started_not_completed", T.IntegerType()),
       ("last_visit_days_ago", T.IntegerType()),
       ("products_viewed", T.StringType()),
       ("credit_score", T.IntegerType()),
       ("existing_loan_count", T.IntegerType()),
       ("total_emi_burden", T.LongType()),
       ("credit_utilization", T.DoubleType()),
       ("payment_history_score", T.IntegerType()),
       ("actually_took_loan", T.IntegerType()),
       ("loan_type_taken", T.StringType()),
       ("loan_amount_taken", T.LongType())]
)

PROSPECTS = T.StructType([T.StructField(n, t, True) for n, t in _PROSPECT_FIELDS])

UPI_TXNS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("txn_ts", T.TimestampNTZType()),
    T.StructField("posted_at", T.TimestampNTZType()),
    T.StructField("direction", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("counterparty_vpa", T.StringType()),
    T.StructField("note", T.StringType()),
])

PAGE_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("page_path", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("dwell_seconds", T.IntegerType()),
    T.StructField("device", T.StringType()),
])

PITCH_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LOAN_PRODUCTS = T.StructType([
    T.StructField("loan_type", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("annual_rate", T.DoubleType()),
    T.StructField("tenure_min_months", T.IntegerType()),
    T.StructField("tenure_max_months", T.IntegerType()),
    T.StructField("income_multiple_min", T.DoubleType()),
    T.StructField("income_multiple_max", T.DoubleType()),
    T.StructField("amount_ceiling", T.LongType()),
])

MONTHLY_SERIES = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("txn_count", T.LongType()),
])

TABLE_SCHEMAS = {
    "prospects": PROSPECTS,
    "upi_txns": UPI_TXNS,
    "page_events": PAGE_EVENTS,
    "pitch_replies": PITCH_REPLIES,
    "loan_products": LOAN_PRODUCTS,
}
