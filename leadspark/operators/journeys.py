"""How far customers get from viewing a loan product to applying for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import grouped_running_totals

STEPS = ("page_view", "calculator_use", "application_start", "application_submit")
_HOUR = 3_600_000_000


def step_times(events: DataFrame, steps: tuple[str, ...] = STEPS) -> DataFrame:
    """Per customer and product, ``reached``: the moments at which the steps were
    reached, in order, as far as the customer got. A step is reached at its
    earliest event that is not before the step ahead of it. Copies of an event
    change nothing.

    One customer may have a large share of all events. Each day is therefore
    read by itself: whichever step a customer had reached before it, the day
    says how far they got on it. Only these few moments a day are put in order.
    """
    day = Window.partitionBy("customer_id", "product", "day")
    rows = (events.where(F.col("customer_id").isNotNull() & F.col("product").isNotNull() & F.col("event_type").isin(*steps))
            .select("customer_id", "product", "event_type", "event_ts", F.to_date("event_ts").alias("day")))
    for further in range(1, len(steps) + 1):
        found = {}
        for done in range(len(steps) - further + 1):
            step = done + further
            hit = F.col("event_type") == steps[step - 1]
            if further > 1:
                hit &= F.col("event_ts") >= F.col(f"from_{done}_to_{step - 1}")
            found[f"from_{done}_to_{step}"] = F.min(F.when(hit, F.col("event_ts"))).over(day)
        rows = rows.withColumns(found)
    nothing = F.array().cast("array<timestamp_ntz>")
    reached = [F.array(*[F.min(f"from_{done}_to_{step}") for step in range(done + 1, len(steps) + 1)]) for done in range(len(steps))]
    days = rows.groupBy("customer_id", "product", "day").agg(F.array(*reached, nothing).alias("from_step"))
    in_order = days.groupBy("customer_id", "product").agg(F.sort_array(F.collect_list(F.struct("day", "from_step"))).alias("days"))
    return in_order.select("customer_id", "product", F.aggregate(
        "days", nothing, lambda so_far, d: F.concat(so_far, F.filter(F.get(d["from_step"], F.size(so_far)), lambda t: t.isNotNull()))
    ).alias("reached"))


def application_journeys(events: DataFrame, steps: tuple[str, ...] = STEPS) -> DataFrame:
    """Per product and step, how many customers reached it and the median hours
    that they took from the step before it (null for the first step, or if
    nobody did)."""
    times = step_times(events, steps)
    rows = times.select("product", F.explode(F.array(*[F.struct(
        F.lit(i + 1).alias("step"), F.lit(name).alias("event_type"),
        (F.size("reached") > i).cast("long").alias("customers"),
        (F.timestamp_diff("MICROSECOND", F.get("reached", F.lit(i - 1)), F.get("reached", F.lit(i))) if i
         else F.lit(None).cast("long")).alias("took")) for i, name in enumerate(steps)])).alias("s")).select("product", "s.*")
    group = ["product", "step", "event_type"]
    counts = rows.groupBy(*group, "took").agg(F.sum("customers").alias("customers"))
    ran = grouped_running_totals(counts, group, "took", ["customers"])
    # With an even number there are two middle values, else they are the same.
    middle = [F.min(F.when(F.col("cum_customers") >= F.expr(position), F.col("took")))
              for position in ("(total_customers + 1) div 2", "total_customers div 2 + 1")]
    return ran.groupBy(*group).agg(F.max("total_customers").alias("customers"),
                                   ((middle[0] + middle[1]) / F.lit(2.0 * _HOUR)).alias("median_hours"))
