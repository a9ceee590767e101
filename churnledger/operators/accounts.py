"""Payment sequence analysis per account, ordered by payment date and then ID.

All operations use range-sliced scans to spread large corporate accounts across many tasks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from churnledger.functions.numbers import null_to_zero, total
from churnledger.functions.terms import all_not_null, is_completed_attempt, is_paid
from churnledger.operators.ordered import (
    SLICE_COLUMN,
    RangeSlices,
    following,
    previous_non_null,
    running_total,
    scan,
)
from churnledger.sources.workspace import materialize

PAYMENT_COLUMNS = ["payment_id", "customer_id", "payment_date", "amount"]
ACCOUNT_KEYS = ["customer_id"]
CHARGE_KEYS = ["customer_id", "amount"]
PAYMENT_ORDER = ["payment_date", "payment_id"]


def find_failure_streaks(payments: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of consecutive failed payments. A streak is open until a payment succeeds."""
    attempts = payments.where(is_completed_attempt()).select(
        *PAYMENT_COLUMNS, is_paid().alias("paid")
    )
    next_paid_id = following(F.when(F.col("paid"), F.col("payment_id")))
    return (
        scan(
            attempts,
            ACCOUNT_KEYS,
            PAYMENT_ORDER,
            distinct=True,
            sampled=payments,
            ended_by=next_paid_id,
        )
        .where(~F.col("paid"))
        .groupBy("customer_id", "ended_by")
        .agg(
            F.min(F.struct(*PAYMENT_ORDER)).alias("first"),
            F.max("payment_date").alias("last_date"),
            F.count("*").alias("failures"),
            total("amount").alias("failed_amount"),
        )
        .where(F.col("failures") >= min_failures)
        .select(
            F.col("first.payment_id").alias("first_payment_id"),
            "customer_id",
            F.col("first.payment_date").alias("first_date"),
            "last_date",
            "failures",
            "failed_amount",
            F.col("ended_by").isNull().alias("is_open"),
        )
    )


def find_failure_recoveries(payments: DataFrame, max_days: int = 14) -> DataFrame:
    """Return each failed payment with the next success of the same amount, if within `max_days`."""
    attempts = payments.where(is_completed_attempt() & all_not_null("amount"))
    attempts = attempts.select(*PAYMENT_COLUMNS, is_paid().alias("paid"))
    next_paid = following(F.when(F.col("paid"), F.struct(*PAYMENT_ORDER)))
    days = F.datediff("retry.payment_date", "payment_date")
    return (
        scan(
            attempts,
            CHARGE_KEYS,
            PAYMENT_ORDER,
            distinct=True,
            sampled=payments,
            retry=next_paid,
        )
        .where(~F.col("paid"))
        .select(
            *PAYMENT_COLUMNS,
            F.when(days <= max_days, F.col("retry.payment_id")).alias("recovered_by"),
            F.when(days <= max_days, days).alias("days_to_recover"),
        )
    )


def find_double_charges(payments: DataFrame, max_days: int = 3) -> DataFrame:
    """Find successful payments made within `max_days` of a previous one for the same amount."""
    paid = payments.where(
        is_completed_attempt() & is_paid() & (F.col("amount") > 0)
    ).select(*PAYMENT_COLUMNS)
    previous_payment = previous_non_null(F.struct(*PAYMENT_ORDER))
    return (
        scan(
            paid,
            CHARGE_KEYS,
            PAYMENT_ORDER,
            distinct=True,
            sampled=payments,
            before=previous_payment,
        )
        .select(
            *PAYMENT_COLUMNS,
            F.col("before.payment_id").alias("previous_payment_id"),
            F.datediff("payment_date", "before.payment_date").alias("days_apart"),
        )
        .where(F.col("days_apart") <= max_days)
    )


def build_statements(payments: DataFrame) -> DataFrame:
    """Build numbered statement lines with cumulative and rolling 90-day paid totals."""
    paid_amount = null_to_zero(F.when(is_paid(), F.col("amount"))).alias("paid_amount")
    with_epoch_day = payments.withColumn("day", F.unix_date("payment_date"))
    slices = RangeSlices(with_epoch_day, ACCOUNT_KEYS, ["day", "payment_id"])
    valid_payments = with_epoch_day.where(all_not_null("customer_id", "payment_date"))
    lines = slices.assign_distinct(
        valid_payments.select("customer_id", "day", "payment_id", paid_amount)
    )

    # For sliced accounts the 90-day window can span slices, so compute it from daily totals.
    daily_keys = ["customer_id", SLICE_COLUMN, "day"]
    cross_slice_totals = (
        lines.where(slices.is_cut)
        .groupBy(*daily_keys)
        .agg(F.sum("paid_amount").alias("paid_amount"))
        .select(
            *daily_keys,
            _sum_last_90_days(Window.partitionBy("customer_id")).alias("across_slices"),
        )
    )
    in_slice_total = _sum_last_90_days(Window.partitionBy("customer_id", SLICE_COLUMN))
    return (
        slices.scan(
            lines,
            line_no=running_total(F.lit(1)),
            paid_to_date=running_total(F.col("paid_amount")),
        )
        .withColumn("in_slice", in_slice_total)
        .join(materialize(cross_slice_totals), daily_keys, "left")
        .select(
            "payment_id",
            "customer_id",
            F.date_from_unix_date("day").alias("payment_date"),
            "line_no",
            "paid_amount",
            "paid_to_date",
            F.coalesce("across_slices", "in_slice").alias("paid_last_90d"),
        )
    )


def _sum_last_90_days(account_window: WindowSpec) -> Column:
    """Compute the rolling 90-day paid total as the difference of two cumulative sums.

    This runs in linear time, whereas a sliding frame is re-aggregated for each row.
    """

    def sum_paid_through(days_ago: int) -> Column:
        frame = account_window.orderBy("day").rangeBetween(
            Window.unboundedPreceding, -days_ago
        )
        return null_to_zero(F.sum("paid_amount").over(frame))

    return sum_paid_through(0) - sum_paid_through(90)
