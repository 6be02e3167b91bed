"""Snapshot values measured from the live feeds instead.

The prospect snapshot carries ready-made counts, amounts, flags and spend-timing
values. The clickstream and the ledger hold what they are made of.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..policy import INTENT_FEATURES, LIFE_EVENT_POINTS, SPEND_CATEGORIES
from .ledger import LEDGER_EVENT_POINTS, WINDOW_MONTHS, WINDOW_START, _window_end, detect_life_events, month_index

#: Spending is followed for so many days after a credit.
FOLLOWED_DAYS = 28
_DAY = 86_400_000_000


def spend_velocity(txns: DataFrame, start: _dt.datetime = WINDOW_START, months: int = WINDOW_MONTHS) -> DataFrame:
    """How fast each customer spends the largest credit of each month.

    ``pct_spent_within_3_days`` is what was spent up to 72 hours after the credit,
    as a share of it and at most 1. ``days_to_depletion`` counts the whole days
    until spending reached the credit, from 1 to 28, and is 28 if it did not.
    Successful postings with an amount count, each ``txn_id`` once; those of
    later months are followed too. Of equal credits the earliest counts.

    A customer may hold a large share of the ledger. Debits therefore meet the
    credits by customer and week, and are summed for each day since the credit
    before anything is sorted: the running sum goes over 28 rows at most.
    """
    rows = txns.where((F.col("status") == "SUCCESS") & (F.col("amount") > 0))
    ts, end = F.col("txn_ts"), _window_end(start, months)
    credits = (rows.where((F.col("direction") == "CR") & (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))
               .groupBy("customer_id", month_index(ts, start).cast("int").alias("month"))
               .agg(F.min(F.struct((-F.col("amount")).alias("less"), "txn_ts", "txn_id")).alias("first"))
               .select("customer_id", "month", (-F.col("first.less")).alias("credit_amount"), F.col("first.txn_ts").alias("credit_ts")))

    def week(column: str) -> str:
        return f"datediff({column}, DATE'1970-01-01') div 7"

    followed = credits.withColumn("week", F.explode(F.expr(f"sequence({week('credit_ts')}, {week(f'credit_ts + INTERVAL {FOLLOWED_DAYS} DAYS')})")))
    debits = (rows.where(F.col("direction") == "DR").select("txn_id", "customer_id", "txn_ts", "amount").distinct()
              .withColumn("week", F.expr(week("txn_ts"))))
    keys = ["customer_id", "month", "credit_amount", "credit_ts"]
    spent = (debits.join(followed, ["customer_id", "week"])
             .withColumn("since", F.expr("timestampdiff(MICROSECOND, credit_ts, txn_ts)"))
             .where((F.col("since") > 0) & (F.col("since") < FOLLOWED_DAYS * _DAY))
             .groupBy(*keys, F.expr(f"since div {_DAY}").alias("day"))
             .agg(F.sum("amount").alias("spent"), F.sum(F.when(F.col("since") <= 3 * _DAY, F.col("amount"))).alias("early")))
    so_far = F.sum("spent").over(Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    timing = (spent.withColumn("so_far", so_far).groupBy(*keys)
              .agg(F.sum("early").alias("early"), F.min(F.when(F.col("so_far") >= F.col("credit_amount"), F.col("day"))).alias("day")))
    return (credits.join(timing.drop("credit_amount", "credit_ts"), ["customer_id", "month"], "left")
            .select("customer_id", "month", "credit_amount", F.dayofmonth("credit_ts").alias("credit_day"),
                    F.least(F.coalesce(F.col("early"), F.lit(0)) / F.col("credit_amount"), F.lit(1.0)).alias("pct_spent_within_3_days"),
                    F.greatest(F.coalesce("day", F.lit(FOLLOWED_DAYS)), F.lit(1)).cast("int").alias("days_to_depletion")))


#: Snapshot column and ledger category of each monthly amount.
AMOUNTS = (("salary_credits", "salary"), ("other_income_credits", "other_income"), *((f"upi_{c}", c) for c in SPEND_CATEGORIES))


def with_feed_values(customers: DataFrame, series: DataFrame, behaviour: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """Customers with their browsing from ``behaviour`` (the clickstream's intent
    features), monthly amounts in whole rupees from the ledger ``series``, and the
    life events that the series shows. Columns of those names are replaced, the
    others stay. Customers that a feed lacks get its values for no activity.
    """
    amounts = series.groupBy("customer_id").agg(
        *[F.expr(f"coalesce(sum(CASE WHEN category = '{c}' THEN amount END), 0) div {months}").alias(name) for name, c in AMOUNTS])
    flags = [flag for flag, _ in LIFE_EVENT_POINTS]
    events = detect_life_events(series).select(
        "customer_id", *[F.array_contains("events", name).cast("int").alias(flag) for flag, (name, _) in zip(flags, LEDGER_EVENT_POINTS)])
    replaced = [*INTENT_FEATURES, *(name for name, _ in AMOUNTS), *flags]
    joined = (customers.drop(*replaced).join(behaviour.select("customer_id", *INTENT_FEATURES), "customer_id", "left")
              .join(amounts, "customer_id", "left").join(events, "customer_id", "left"))
    return joined.na.fill(0, [name for name, _ in AMOUNTS] + flags)
