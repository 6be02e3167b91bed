"""Scoring policy: every weight, threshold, grouping and label in one place.

The values below are the lead-scoring rules of the product. Operators take a
:class:`ScoringPolicy` argument so a team can trial other weights without
touching code; the defaults are the production rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The fifteen monthly UPI spend categories, in snapshot column order.
SPEND_CATEGORIES = (
    "food_dining", "groceries", "shopping", "rent", "emi_payments",
    "investments_sip", "insurance_premium", "education", "travel",
    "entertainment", "fuel", "medical", "subscription_services",
    "utility_bills", "loan_repayments",
)

# Spend groups used by the cash-flow segmentation (names without the upi_ prefix).
NEEDS = ("groceries", "utility_bills", "rent", "medical", "fuel", "education")
WANTS = ("food_dining", "shopping", "subscription_services", "travel")
LUXURY = ("entertainment",)
EMI = ("emi_payments", "loan_repayments")
INVEST = ("investments_sip", "insurance_premium")

# The income view groups spend differently from the segmentation above.
VIEW_NEEDS = ("food_dining", "groceries", "rent", "utility_bills", "medical")
VIEW_WANTS = ("shopping", "entertainment", "travel", "subscription_services")

# Points per life-event flag; the total is capped at 100.
LIFE_EVENT_POINTS = (
    ("salary_hike_detected", 30),
    ("new_rent_payment", 20),
    ("education_spend_increase", 20),
    ("medical_expenses_spike", 15),
    ("marriage_indicators", 25),
    ("investment_maturity", 10),
    ("vehicle_insurance_lapse", 20),
)

# Life events shown in the lead detail view, in display order:
# flag, event title, icon name, description.
LISTED_LIFE_EVENTS = (
    ("salary_hike_detected", "Salary Hike Detected", "salary",
     "Salary credits went up; there is more room for an instalment."),
    ("new_rent_payment", "New Rent Payment", "rent",
     "Rent is being paid for the first time, as after a move."),
    ("education_spend_increase", "Education Spend Increase", "education",
     "Fees or course payments have grown."),
    ("medical_expenses_spike", "Medical Expense Spike", "medical",
     "Medical bills are well above the usual level."),
    ("marriage_indicators", "Marriage Indicators", "wedding",
     "Purchases look like those before a wedding."),
)

# Spending view: six categories with display labels, in tie-break order.
SPENDING_VIEW = (
    ("upi_food_dining", "Food & Dining"),
    ("upi_groceries", "Groceries"),
    ("upi_shopping", "Shopping"),
    ("upi_rent", "Rent"),
    ("upi_travel", "Travel"),
    ("upi_medical", "Medical"),
)

# Best time to call, by exact occupation; anything else gets the default.
CONTACT_WINDOWS = (
    ("IT Professional", "Weekday evenings, 7-9 PM"),
    ("Government Employee", "Lunch hour, 1-2 PM"),
    ("Doctor", "Weekend mornings, 10-12 PM"),
    ("Business Owner", "Weekday mornings, 10-12 PM"),
    ("Teacher", "After school hours, 4-6 PM"),
    ("Engineer", "Weekday evenings, 6-8 PM"),
    ("CA", "Weekday mornings, 9-11 AM"),
    ("Freelancer", "Weekday afternoons, 2-5 PM"),
    ("Gig Worker", "Evenings, 6-9 PM"),
)
DEFAULT_CONTACT_WINDOW = "Weekday afternoons, 2-4 PM"

# The five clickstream behaviour features the intent model reads, in order.
INTENT_FEATURES = (
    "loan_page_visits", "loan_calculator_usage", "time_on_loan_pages",
    "application_started_not_completed", "last_visit_days_ago",
)
LABEL = "actually_took_loan"

TIERS = ("Hot", "Warm", "Cold")


@dataclass(frozen=True)
class ScoringPolicy:
    """Weights and thresholds of the lead score."""

    intent_weight: float = 0.40
    capacity_weight: float = 0.35
    propensity_weight: float = 0.25
    hot_threshold: float = 75.0
    warm_threshold: float = 50.0
    # Capacity: retained share of income that earns full marks, and blend.
    retained_full_marks: float = 0.40
    capacity_retained_weight: float = 0.85
    capacity_discipline_weight: float = 0.15
    # Discipline: blend of slow spending and balance life.
    discipline_spend_weight: float = 0.6
    discipline_depletion_weight: float = 0.4
    depletion_full_marks_days: float = 20.0
    # Defaults for optional snapshot columns.
    default_pct_spent_3_days: float = 0.15
    default_depletion_days: int = 20
    default_bureau_available: int = 1
    default_months_of_data: int = 6
    default_tenure_years: int = 0
    # Confidence grading.
    history_months_needed: int = 4
    tenure_years_needed: int = 1
    propensity_cap: int = 100
    life_event_points: tuple = field(default=LIFE_EVENT_POINTS)
    # Assumed conversion per tier and baseline, in percent of leads.
    hot_conversion: float = 0.35
    warm_conversion: float = 0.10
    baseline_conversion_pct: float = 1.0
    # Book value fallback per lead and default offer amount, in rupees.
    hot_fallback_amount: int = 1_500_000
    warm_fallback_amount: int = 500_000
    default_offer_amount: int = 500_000
    default_product: str = "Personal Loan"
    qualified_min_score: float = 20.0


DEFAULT_POLICY = ScoringPolicy()
