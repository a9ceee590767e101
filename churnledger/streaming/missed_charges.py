"""Missed-charge alerts, raised by event-time timeouts in Spark's state store.

Charges due on the same day share a deadline, so state is keyed by deadline and account shard
(`lane`) rather than by account. Each entry holds one array of pending accounts and one timer.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from churnledger import rules
from churnledger.functions.dates import to_epoch_micros, from_epoch_micros
from churnledger.functions.terms import (
    last_billable_date,
    count_charges_through,
    all_not_null,
    is_completed_attempt,
)
from churnledger.operators.series import union_by_name, explode_range
from churnledger.session import add_package_to_worker_path
from churnledger.sources.store import Upsert
from churnledger.streaming.clock import (
    EVENT_TIME,
    LAG_MILLIS,
    with_event_time_watermark,
    finalization_event_time,
    filter_after_watermark,
)
from churnledger.streaming.updater import Batch, Updater

# With this many subscriptions per shard, no state entry exceeds 8 MB.
ACCOUNTS_PER_SHARD = 1_000_000

_ROWS_PER_CHUNK = 1 << 20
_FAR_FUTURE = date(pd.Timestamp.max.year, 1, 1)


@dataclass(frozen=True)
class BillingCalendar:
    """The schedule of due dates, and the grace period in which a payment still matches a charge."""

    window_end: date = rules.WINDOW_END
    cycle_days: int = rules.CYCLE_DAYS
    grace_days: int = 7

    def dues(self, subscriptions: DataFrame) -> DataFrame:
        """Return the customer_id and due_date of every charge."""
        return self._charges(
            subscriptions, F.lit(0), last_billable_date(self.window_end)
        )

    def answered(
        self, payments: DataFrame, subscriptions: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Return the charges that each payment matches, with the payment's `extra_columns`."""
        last_expired_date = F.date_sub("payment_date", self.grace_days + 1)
        end_date = F.least("payment_date", last_billable_date(self.window_end))
        joined = payments.join(subscriptions, "customer_id")
        return self._charges(
            joined,
            count_charges_through(last_expired_date, self.cycle_days),
            end_date,
            *extra_columns,
        )

    def _charges(
        self, df: DataFrame, first_cycle: Column, end_date: Column, *extra_columns: str
    ) -> DataFrame:
        cycles = explode_range(
            first_cycle, count_charges_through(end_date, self.cycle_days) - 1
        )
        due_date = F.date_add(
            "start_date", (F.col("cycle") * self.cycle_days).cast("int")
        )
        return df.withColumn("cycle", cycles).select(
            "customer_id", due_date.alias("due_date"), *extra_columns
        )


def build_missed_charges_updater(
    payments: DataFrame,
    due_charges: DataFrame,
    subscriptions: DataFrame,
    calendar: BillingCalendar,
    lanes: int,
) -> Updater:
    """Build an updater for `alerts`: charges with no matching payment attempt by their deadline.

    Payments must arrive in booking order. The deadline is the end of the grace period. An alert is
    written when event time reaches it, even if the account has no events, and a late payment only
    sets its answered_at. `due_charges` streams `calendar.dues`; each day's charges must arrive in
    one batch, no later than that day's payments. `calendar` and `lanes` (the number of shards)
    must not change when the stream is resumed.
    """
    add_package_to_worker_path(payments.sparkSession)
    watermarked = with_event_time_watermark(payments, F.col("booked_at"))
    booked_micros = to_epoch_micros(F.col("booked_at"))
    attempts = filter_after_watermark(
        watermarked,
        is_completed_attempt(),
        ["customer_id", "payment_date", booked_micros.alias("booked")],
    )
    attempts = attempts.drop(EVENT_TIME)
    earliest_attempts = attempts.mapInArrow(_keep_earliest_bookings, attempts.schema)
    matched_charges = calendar.answered(earliest_attempts, subscriptions, "booked")

    deadline = F.date_add("due_date", calendar.grace_days + 1)
    events = union_by_name([matched_charges, due_charges]).withColumn(
        "is_due", ~all_not_null("booked")
    )
    keyed_events = events.where(all_not_null("customer_id")).select(
        to_epoch_micros(deadline).alias("deadline"),
        F.pmod(F.xxhash64("customer_id"), F.lit(lanes)).alias("lane"),
        "customer_id",
        "is_due",
        F.coalesce("booked", F.lit(0)).alias("booked"),
        # The watermark only drives timeouts. No row is dropped as late, since updates are idempotent.
        finalization_event_time(F.lit(_FAR_FUTURE), watermarked),
    )
    alert_updates = keyed_events.groupBy("deadline", "lane").applyInPandasWithState(
        _track_due_charges,
        outputStructType="deadline long, customer_id long, is_alert boolean, booked long",
        stateStructType="has_dues boolean, customers binary",
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )

    def compute_changes(batch: Batch) -> dict:
        deadline_time = from_epoch_micros(F.col("deadline"))
        is_alert = F.col("is_alert")
        updates = batch.rows.select(
            "customer_id",
            F.date_sub(deadline_time.cast("date"), calendar.grace_days + 1).alias(
                "due_date"
            ),
            F.when(is_alert, deadline_time).alias("deadline"),
            F.when(~is_alert, from_epoch_micros(F.col("booked"))).alias("answered_at"),
        )
        alerts = (
            batch.with_stored(updates, "alerts", *due_charges.columns)
            .groupBy(*due_charges.columns)
            .agg(
                F.max("deadline").alias("deadline"),
                F.min("answered_at").alias("answered_at"),
            )
        )
        return {
            "alerts": Upsert(
                alerts.where(all_not_null("deadline")), due_charges.columns
            )
        }

    return Updater(alert_updates, compute_changes, stateful=True)


def _keep_earliest_bookings(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate to the earliest booking per account and day, to shrink the shuffle for hot keys.

    A streaming groupBy would have to keep the rows in the state store to do the same.
    """

    def aggregate_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(chunk)
        grouped = table.group_by(["customer_id", "payment_date"], use_threads=False)
        return (
            grouped.aggregate([("booked", "min")])
            .rename_columns(chunk[0].schema.names)
            .to_batches()
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_CHUNK:
            yield from aggregate_chunk(buffer)
            buffer = []
    yield from aggregate_chunk(buffer) if buffer else ()


def _track_due_charges(
    key: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Remove accounts with an on-time payment attempt, and alert on the rest after the deadline.

    Until the day's due charges arrive, the state holds the accounts already matched instead.
    """
    deadline = int(key[0])
    empty_ids = np.empty(0, "<i8")
    has_dues, stored_ids = state.get if state.exists else (False, b"")
    stored_ids = np.frombuffer(stored_ids, "<i8")
    pending_ids, matched_ids = (
        (stored_ids, empty_ids) if has_dues else (empty_ids, stored_ids)
    )
    timeout_millis = deadline // 1000 - LAG_MILLIS - 1
    is_expired = state.getCurrentWatermarkMs() > timeout_millis

    for pdf in filter(len, frames):
        due_charges = pdf[pdf.is_due]
        attempts = pdf[~pdf.is_due]
        is_late = attempts.booked >= deadline
        pending_ids = np.union1d(pending_ids, due_charges.customer_id)
        matched_ids = np.union1d(matched_ids, attempts.customer_id[~is_late])
        # A late attempt shows that the deadline has passed, one batch before the watermark does.
        has_dues = has_dues or not due_charges.empty
        is_expired = is_expired or is_late.any()
        if is_late.any():
            yield attempts.loc[is_late, ["deadline", "customer_id", "booked"]].assign(
                is_alert=False
            )

    pending_ids = np.setdiff1d(pending_ids, matched_ids, assume_unique=True)
    if is_expired:
        state.remove()
        alerts = pd.DataFrame({"customer_id": pending_ids})
        yield alerts.assign(deadline=deadline, booked=0, is_alert=True)
    else:
        state.update(
            (
                has_dues,
                (pending_ids if has_dues else matched_ids).astype("<i8").tobytes(),
            )
        )
        state.setTimeoutTimestamp(timeout_millis)
