"""Reconcile service with payments: credits for billed time with open tickets, and unpaid gaps."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.dates import DAY, HOUR
from churnledger.functions.numbers import safe_divide
from churnledger.functions.terms import is_paid
from churnledger.operators import intervals
from churnledger.operators.skew import shuffled_if_large
from churnledger.operators.support import get_open_intervals
from churnledger.sources.workspace import materialize


def compute_credits_by_charge(
    charges: DataFrame,
    tickets: DataFrame,
    window_end: date = rules.WINDOW_END,
    cycle_days: int = rules.CYCLE_DAYS,
) -> DataFrame:
    """Compute the prorated `credit` for each charge whose billing cycle overlaps an open ticket.

    Overlapping or adjacent tickets are merged into one outage and counted once, so no credit
    exceeds its charge. `spells` (the outage count), `open_hours` and `longest_hours` cover only
    the charge's billing cycle.
    """
    cycle_start = F.unix_date("payment_date").cast("long") * DAY
    overlap = F.col("stop") - F.col("start")
    cycle_stop = cycle_start + cycle_days * DAY
    outages = materialize(
        intervals.union(get_open_intervals(tickets, window_end), ["customer_id"])
    )
    # Most charges overlap no outage, so filter them out before materializing and binning.
    # A customer has at most one outage per day, so the date range bounds comparisons per charge.
    outage_bounds = shuffled_if_large(outages.toDF("_customer", "_from", "_to"))
    overlaps_cycle = (F.col("_from") < cycle_stop) & (cycle_start < F.col("_to"))
    affected_charges = charges.join(
        outage_bounds,
        (F.col("customer_id") == F.col("_customer")) & overlaps_cycle,
        "left_semi",
    )
    cycles = materialize(
        affected_charges.withColumns({"start": cycle_start, "stop": cycle_stop})
    )
    return (
        intervals.overlap_join(outages, cycles, ["customer_id"])
        .groupBy("customer_id", F.col("payment_date").alias("charge_date"))
        .agg(
            F.count("*").alias("spells"),
            (F.sum(overlap) / HOUR).alias("open_hours"),
            (F.max(overlap) / HOUR).alias("longest_hours"),
            safe_divide(
                F.sum(F.col("amount") * overlap), F.lit(cycle_days * DAY)
            ).alias("credit"),
        )
    )


def find_unpaid_gaps(
    subscriptions: DataFrame,
    payments: DataFrame,
    window_end: date = rules.WINDOW_END,
    cycle_days: int = rules.CYCLE_DAYS,
) -> DataFrame:
    """Find date ranges in which a subscription was active but not covered by a payment.

    Service runs from the start date through cancellation or `window_end`. A successful payment of
    any positive amount covers `cycle_days` from its date; overlapping coverage does not stack.
    `unpaid_fees` prorates the stored fee over the gap, and `payments_resumed` distinguishes gaps
    closed by a payment from those that last until the end of service.
    """
    payment_day = F.unix_date("payment_date")
    service_stop = F.unix_date(F.least("cancellation_date", F.lit(window_end))) + 1
    service_periods = subscriptions.withColumns(
        {"start": F.unix_date("start_date"), "stop": service_stop}
    )
    paid = payments.where(is_paid() & (F.col("amount") > 0))
    paid_periods = paid.withColumns(
        {"start": payment_day, "stop": payment_day + cycle_days}
    )
    gaps = intervals.difference(service_periods, paid_periods, ["customer_id"])
    gap_days = (F.col("stop") - F.col("start")).cast("long")
    # The date range bounds the number of gaps per customer, so this join has no hot key.
    return gaps.join(subscriptions, "customer_id").select(
        "customer_id",
        F.date_from_unix_date("start").alias("first_day"),
        F.date_from_unix_date(F.col("stop") - 1).alias("last_day"),
        gap_days.alias("days"),
        safe_divide(F.col("monthly_fee") * gap_days, F.lit(cycle_days)).alias(
            "unpaid_fees"
        ),
        (F.col("stop") < service_stop).alias("payments_resumed"),
    )
