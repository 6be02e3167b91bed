"""Made-up prospect rows for unit tests, built on one neutral base row."""

from __future__ import annotations

from leadspark.sources.schemas import PROSPECTS

BASE_ROW = {f.name: None for f in PROSPECTS.fields}
BASE_ROW.update({
    "customer_id": "CUST000000001", "name": "Test Person", "age": 30, "gender": "Female",
    "city": "Pune", "occupation": "Engineer", "employer_name": "Acme", "employment_type": "Salaried",
    "account_type": "Savings", "account_tenure_years": 2, "avg_monthly_balance": 0,
    "salary_credits": 0, "other_income_credits": 0, "total_emi_burden": 0,
    "pct_income_spent_within_3_days": 0.15, "days_to_balance_depletion": 20,
    "credit_bureau_available": 1, "months_of_data_available": 6,
    "low_financial_discipline_flag": 0, "atm_withdrawals_count": 0, "atm_withdrawals_amount": 0,
    "salary_credit_day_of_month": 1, "app_login_frequency": "Weekly", "loan_page_visits": 0,
    "loan_calculator_usage": 0, "time_on_loan_pages": 0, "application_started_not_completed": 0,
    "last_visit_days_ago": 5, "products_viewed": "None", "credit_score": 700,
    "existing_loan_count": 0, "credit_utilization": 0.3, "payment_history_score": 80,
    "actually_took_loan": 0, "loan_type_taken": "None", "loan_amount_taken": 0,
})
for _f in PROSPECTS.fieldNames():
    if _f.startswith("upi_"):
        BASE_ROW[_f] = 0
for _f in ("salary_hike_detected", "new_rent_payment", "education_spend_increase",
           "medical_expenses_spike", "marriage_indicators", "investment_maturity",
           "vehicle_insurance_lapse"):
    BASE_ROW[_f] = 0


def prospects_df(spark, overrides: list[dict]):
    """One made-up prospect row per override dict; ids are numbered."""
    rows = []
    for i, o in enumerate(overrides, start=1):
        row = dict(BASE_ROW, customer_id=f"CUST{i:09d}")
        row.update(o)
        rows.append(tuple(row[f] for f in PROSPECTS.fieldNames()))
    return spark.createDataFrame(rows, PROSPECTS)
