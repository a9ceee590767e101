"""Finalize daily payment aggregates using a watermark on the booking time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnledger.functions.numbers import MONEY_TOTAL, total
from churnledger.functions.terms import all_not_null, is_paid
from churnledger.operators.series import union_by_name
from churnledger.sources.store import Append
from churnledger.streaming.clock import (
    EVENT_TIME,
    with_event_time_watermark,
    finalization_event_time,
    filter_after_watermark,
)
from churnledger.streaming.updater import Batch, Updater

ALLOWED_LATENESS_DAYS = 3


def build_daily_close_updater(
    payments: DataFrame,
    lateness_days: int = ALLOWED_LATENESS_DAYS,
    deduplicate: bool = True,
) -> Updater:
    """Build an updater that appends to `closed_days` and `set_aside` from a payments stream.

    Payments must arrive in booking order. A day closes when event time is `lateness_days` past its
    end. Its aggregates are then appended once and evicted from state. Payments booked from then on
    go to `set_aside` as 'late', and those without a date as 'undated'. A duplicate has the same
    booking time as the original, so an ID stays in state only until event time advances, after
    which the watermark drops the duplicate.

    Deduplication costs one state entry per payment in a batch. Set `deduplicate` to False for a
    feed that is already deduplicated, such as a replay.
    """
    watermarked_df = with_event_time_watermark(payments, F.col("booked_at"))
    closing_time = _closing_time(lateness_days)
    reason = F.when(~all_not_null("payment_date"), "undated").when(
        F.col("booked_at") >= closing_time, "late"
    )

    def filter_and_deduplicate(condition: Column) -> DataFrame:
        df = filter_after_watermark(
            watermarked_df, all_not_null("payment_id") & condition, payments.columns
        )
        return df.dropDuplicates(["payment_id", EVENT_TIME]) if deduplicate else df

    on_time_df = filter_and_deduplicate(reason.isNull()).select(
        *payments.columns, finalization_event_time(closing_time, watermarked_df)
    )
    daily_df = (
        on_time_df.groupBy("payment_date", EVENT_TIME)
        .agg(*_daily_aggregates())
        .drop(EVENT_TIME)
    )
    rejected_df = filter_and_deduplicate(reason.isNotNull()).select(
        *payments.columns, reason.alias("reason")
    )

    def process_batch(batch: Batch) -> dict:
        return {
            "closed_days": Append(
                batch.rows.where(~all_not_null("reason")).select(*daily_df.columns)
            ),
            "set_aside": Append(
                batch.rows.where(all_not_null("reason")).select(*rejected_df.columns)
            ),
        }

    return Updater(union_by_name([daily_df, rejected_df]), process_batch, stateful=True)


def build_daily_report(
    closed_days: DataFrame,
    rejected_df: DataFrame,
    payments: DataFrame,
    max_event_time: Column,
    lateness_days: int,
) -> DataFrame:
    """Return daily aggregates with late-payment totals. Open days are computed from `payments`.

    `payments` must already be deduplicated. Only its most recent days are scanned.
    """
    is_closed = F.col("payment_date") <= F.date_sub(
        max_event_time.cast("date"), lateness_days + 1
    )
    open_days = (
        payments.where(~is_closed).groupBy("payment_date").agg(*_daily_aggregates())
    )
    late_df = (
        rejected_df.where(all_not_null("payment_date"))
        .groupBy("payment_date")
        .agg(*_daily_aggregates())
    )
    late_df = late_df.drop("payments_paid").toDF(
        "payment_date", "late_payments", "late_revenue"
    )
    daily_df = union_by_name([closed_days, open_days, late_df])
    sums = (total(name).alias(name) for name in daily_df.columns[1:])
    return daily_df.groupBy("payment_date", is_closed.alias("is_closed")).agg(*sums)


def _closing_time(lateness_days: int) -> Column:
    return F.date_add("payment_date", lateness_days + 1).cast("timestamp_ntz")


def _daily_aggregates() -> list[Column]:
    return [
        F.count("*").alias("payments_total"),
        F.count_if(is_paid()).alias("payments_paid"),
        total(F.when(is_paid(), F.col("amount")))
        .cast(MONEY_TOTAL)
        .alias("revenue_paid"),
    ]
