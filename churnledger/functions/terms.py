"""Business definitions shared by the reports, as expressions over the core tables' columns.

Statuses are compared exactly: 'PAID' and 'paid ' are data errors for the audit to report, and
are never counted as revenue.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnledger.functions.numbers import integer_divide


def is_paid() -> Column:
    """Check whether the payment succeeded."""
    return F.col("payment_status") == "paid"


def is_failed() -> Column:
    """Check whether the payment was attempted and declined."""
    return F.col("payment_status") == "failed"


def is_completed_attempt() -> Column:
    """Check whether the payment is paid or failed and has a customer ID and payment date."""
    return (is_paid() | is_failed()) & all_not_null("customer_id", "payment_date")


def is_churned() -> Column:
    """Check whether the subscription has a cancellation date, regardless of its status."""
    return F.col("cancellation_date").isNotNull()


def all_not_null(first_col: str, *other_cols: str) -> Column:
    """Check that all named columns are non-null, in a form that allows Parquet filter pushdown."""
    is_not_null = F.col(first_col).isNotNull()
    return is_not_null & all_not_null(*other_cols) if other_cols else is_not_null


def delay_bucket(suffix: str = "") -> Column:
    """Assign the installation delay to one of three buckets. Nulls go to the slowest bucket."""
    delay = F.col("installation_delay_days")
    return (
        F.when(delay <= 2, f"0–2{suffix}")
        .when(delay <= 5, f"3–5{suffix}")
        .otherwise(f"6+{suffix}")
    )


def last_billable_date(window_end: date) -> Column:
    """Return the last date on which a subscription can be charged."""
    return F.least("cancellation_date", F.lit(window_end))


def count_charges_through(end_date: Column, cycle_days: int) -> Column:
    """Count charges from start_date through `end_date`, or return 0 if start_date is null."""
    elapsed_days = F.datediff(end_date, "start_date")
    return F.when(
        elapsed_days >= 0, integer_divide(elapsed_days, cycle_days) + 1
    ).otherwise(0)
