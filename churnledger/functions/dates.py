"""Integer representations of calendar months and timestamps.

Rows are grouped by month number (year x 12 + month - 1), which is cheap to hash and
increment. The text label is formatted once per result row.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnledger.functions.numbers import integer_divide

SECOND = 10**6
HOUR = 3600 * 10**6
DAY = 86_400 * 10**6


def to_month_number(date_col: Column | str) -> Column:
    """Convert a date or timestamp column to a month number."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_number(day: date) -> int:
    """Convert a Python date to a month number."""
    return day.year * 12 + day.month - 1


def month_ends(start_date: date, end_date: date) -> list[date]:
    """Return each month-end date from the month of `start_date` through that of `end_date`."""
    next_months = range(month_number(start_date) + 1, month_number(end_date) + 2)
    return [
        date(month // 12, month % 12 + 1, 1) - timedelta(days=1)
        for month in next_months
    ]


def month_start(month: Column) -> Column:
    """Return the first day of the month for a month number."""
    return F.make_date(integer_divide(month, 12).cast("int"), month % 12 + 1, F.lit(1))


def month_end(month: Column) -> Column:
    """Return the last day of the month for a month number."""
    return F.last_day(month_start(month))


def month_label(month: Column) -> Column:
    """Format a month number as yyyy-MM."""
    return F.date_format(month_start(month), "yyyy-MM")


def quarter_label(date_col: Column | str) -> Column:
    """Format a date as its quarter, e.g. 2024-Q1."""
    return F.date_format(date_col, "yyyy-'Q'Q")


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a date or timestamp to epoch microseconds, regardless of the session time zone."""
    return integer_divide(
        timestamp.cast("timestamp_ntz") - _epoch(), F.expr("INTERVAL 1 MICROSECOND")
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp without a time zone."""
    return _epoch() + micros * F.expr("INTERVAL 1 MICROSECOND")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
