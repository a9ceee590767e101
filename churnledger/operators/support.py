"""Support ticket volume, resolution times and post-ticket outcomes."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.dates import (
    DAY,
    HOUR,
    SECOND,
    to_epoch_micros,
    month_label,
    to_month_number,
)
from churnledger.functions.numbers import clamp, flag, safe_divide
from churnledger.functions.terms import all_not_null
from churnledger.operators.intervals import overlap_join, add_overlap_totals
from churnledger.operators.percentiles import percentile, rank_values
from churnledger.operators.series import union_by_name
from churnledger.operators.skew import lookup
from churnledger.sources.workspace import materialize

# Cap resolution times to prevent overflow. The cap is longer than any valid date range.
MAX_RESOLUTION_HOURS = 10**8


def build_resolution_report(tickets: DataFrame, repeat_days: int = 14) -> DataFrame:
    """Report volume, exact resolution-time percentiles and repeat contacts by month and issue type.

    A ticket is a repeat if the customer raised the same issue up to `repeat_days` before.
    """
    dated_tickets = tickets.where(all_not_null("created_date")).distinct()
    dated_tickets = dated_tickets.withColumn("month", to_month_number("created_date"))
    group_cols = ["month", "issue_type"]
    hours_col = "resolution_time_hours"

    resolution_hours = F.when(F.col("resolved_flag"), F.col(hours_col)).alias(hours_col)
    histogram = dated_tickets.groupBy(*group_cols, resolution_hours).agg(
        F.count("*").alias("tickets"), F.count_if("resolved_flag").alias("resolved")
    )
    return (
        union_by_name(
            [
                rank_values(histogram, group_cols, hours_col, "tickets"),
                _count_repeat_tickets(dated_tickets, repeat_days),
            ]
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("tickets").alias("tickets"),
            F.sum("resolved").alias("resolved"),
            percentile(hours_col, 50).alias("median_hours"),
            percentile(hours_col, 90).alias("p90_hours"),
            F.coalesce(F.sum("repeats"), F.lit(0)).alias("repeat_tickets"),
        )
        .withColumn("month", month_label(F.col("month")))
        .withColumnRenamed("month", "year_month")
    )


def _count_repeat_tickets(tickets: DataFrame, repeat_days: int) -> DataFrame:
    """Count repeat tickets per customer, issue type and day.

    Every ticket after a day's first is a repeat, so the window sorts days rather than tickets.
    """
    issue_window = Window.partitionBy("customer_id", "issue_type").orderBy(
        "created_date"
    )
    days_since_previous = F.datediff(
        "created_date", F.lag("created_date").over(issue_window)
    )
    return (
        tickets.where(all_not_null("customer_id", "issue_type"))
        .groupBy("customer_id", "issue_type", "month", "created_date")
        .count()
        .withColumn(
            "repeats", F.col("count") - 1 + flag(days_since_previous <= repeat_days)
        )
        .select("month", "issue_type", "repeats")
    )


def compute_churn_after_ticket(
    tickets: DataFrame,
    subscriptions: DataFrame,
    window_end: date = rules.WINDOW_END,
    follow_up_days: int = 30,
) -> DataFrame:
    """Compute customer churn within `follow_up_days` of a ticket, by issue type and resolution.

    Only tickets raised during a subscription and with a complete follow-up period are included.
    """
    created_date = F.col("created_date")
    days_to_churn = F.datediff("cancellation_date", created_date)
    eligible_tickets = tickets.where(
        created_date <= window_end - timedelta(days=follow_up_days)
    )
    group_cols = ["issue_type", "resolved_flag"]
    return (
        lookup(eligible_tickets, subscriptions, on=["customer_id"], sampled=tickets)
        .where(
            (F.col("start_date") <= created_date)
            & (days_to_churn.isNull() | (days_to_churn >= 0))
        )
        .groupBy(*group_cols, "customer_id")
        .agg(
            F.count_distinct("ticket_id").alias("tickets"),
            F.min(days_to_churn).alias("days_left"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("tickets").alias("tickets"),
            F.count("*").alias("customers"),
            F.count_if(F.col("days_left") <= follow_up_days).alias("lost_customers"),
        )
        .withColumn("loss_rate", F.col("lost_customers") / F.col("customers"))
    )


def get_open_intervals(
    tickets: DataFrame, window_end: date = rules.WINDOW_END
) -> DataFrame:
    """Return when each ticket was open through `window_end`, as `start` and `stop` in microseconds.

    A ticket opens at the start of its creation date. Tickets not marked resolved never close, and
    resolved tickets without a positive resolution time have an empty interval.
    """
    start = to_epoch_micros(F.col("created_date"))
    hours = clamp(
        F.coalesce("resolution_time_hours", F.lit(0)), 0, MAX_RESOLUTION_HOURS
    )
    seconds = F.round(hours.cast("decimal(27, 18)") * (HOUR // SECOND)).cast("long")
    stop = F.least(
        F.when(F.col("resolved_flag"), start + seconds * SECOND),
        _end_of_day_micros(window_end),
    )
    return tickets.where(all_not_null("customer_id", "created_date")).select(
        "ticket_id", "customer_id", start.alias("start"), stop.alias("stop")
    )


def add_open_ticket_stats(
    periods: DataFrame, tickets: DataFrame, window_end: date = rules.WINDOW_END
) -> DataFrame:
    """Add the customer's open ticket statistics to each period from `valid_from` to `valid_to`.

    `open_tickets` counts tickets open at any time in the period, `carried_in` counts those opened
    before it, and `open_hours` sums their overlap. A ticket counts in every period it overlaps.
    """
    start, stop = (to_epoch_micros(F.col(name)) for name in ("valid_from", "valid_to"))
    intervals = periods.withColumns(
        {"start": start, "stop": F.least(stop, _end_of_day_micros(window_end))}
    )
    totals = add_overlap_totals(
        intervals, get_open_intervals(tickets, window_end), ["customer_id"], "ticket_id"
    )
    return totals.select(
        *periods.columns,
        F.col("overlaps").alias("open_tickets"),
        "carried_in",
        safe_divide(F.col("shared"), F.lit(HOUR)).alias("open_hours"),
    )


def join_open_tickets_to_charges(
    charges: DataFrame,
    tickets: DataFrame,
    window_end: date = rules.WINDOW_END,
    cycle_days: int = rules.CYCLE_DAYS,
) -> DataFrame:
    """Join each ticket to the charges whose billing cycles it overlaps, with the overlap in hours.

    `credit` is the charge amount prorated to those hours.
    """
    start = to_epoch_micros(F.col("payment_date"))
    overlap_micros = F.col("stop") - F.col("start")
    billing_cycles = charges.withColumns(
        {"start": start, "stop": start + cycle_days * DAY}
    )
    ticket_intervals = materialize(get_open_intervals(tickets, window_end).distinct())
    return overlap_join(
        ticket_intervals, materialize(billing_cycles), ["customer_id"]
    ).select(
        "ticket_id",
        "customer_id",
        F.col("payment_date").alias("charge_date"),
        (overlap_micros / HOUR).alias("open_hours"),
        safe_divide(F.col("amount") * overlap_micros, F.lit(cycle_days * DAY)).alias(
            "credit"
        ),
    )


def _end_of_day_micros(day: date) -> Column:
    return to_epoch_micros(F.lit(day)) + DAY
