"""Detect fee changes that are never billed by matching two streams with bounded state.

Payments far outnumber changes, and a stream-stream join would buffer every payment in the state
store. Instead, each micro-batch of payments is joined against the changes that are still open, and
state is kept in three stored tables: `open_changes`, `held_charges` and `feed_clocks`.
"""

from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnledger.functions.numbers import MONEY_TOTAL, null_to_zero
from churnledger.functions.terms import all_not_null, is_completed_attempt, is_churned
from churnledger.operators.series import create_literal_df, union_by_name
from churnledger.operators.skew import (
    repartition_by_keys,
    isin_null_safe,
    lookup,
    lookup_with_hot_keys,
    shuffled_if_large,
)
from churnledger.sources.store import Append, Upsert
from churnledger.streaming.updater import Batch, Updater

# Maximum days after a change for the new fee to be charged and booked, respectively.
CHARGE_DAYS, BOOKING_DAYS = 30, 90

# Changes with the same key match the same payments, so they are deduplicated before the join.
_CHANGE_KEY = ["customer_id", "expected_amount", "change_day"]
# Payments with the same key match the same changes, so only the minimum payment_id is needed.
_CHARGE_KEY = ["customer_id", "expected_amount", "payment_date", "booked_day"]

_MIN_EPOCH_DAY = -(2**31)


class _FeedClocks(NamedTuple):
    """Each feed's high-water mark: the latest day read, in days since the Unix epoch."""

    changes: int = _MIN_EPOCH_DAY
    payments: int = _MIN_EPOCH_DAY


def build_fee_changes_updater(
    subscription_changes: DataFrame,
    payments: DataFrame,
    addon_fees: DataFrame,
    large_accounts: Collection[int] = (),
    lanes: int = 1,
) -> Updater:
    """Build an updater that upserts `fee_changes` and appends expired, unmatched ones to `unbilled`.

    Both feeds must arrive in time order. `addon_fees` holds each customer's upsell_fee. To reduce
    skew, payments of `large_accounts` are pre-aggregated and their join key is salted by date into
    `lanes` salt buckets.

    A change stays open until the payments feed passes its booking window, and a payment is buffered
    until the changes feed catches up with it, so either feed may lag arbitrarily. A change dated
    before its own feed's high-water mark is treated as a duplicate.
    """
    is_large = (
        isin_null_safe(F.col("customer_id"), set(large_accounts))
        if large_accounts
        else None
    )
    is_fee_change = ~F.col("is_delete") & all_not_null("monthly_fee") & ~is_churned()
    # Every row advances its feed's high-water mark, so unmatchable rows are nulled out, not dropped.
    fees = subscription_changes.select(
        F.when(is_fee_change, F.col("change_id")).alias("change_id"),
        F.col("customer_id").alias("subscriber"),
        "monthly_fee",
        F.col("changed_at").cast("date").alias("change_day"),
    )
    charges = payments.select(
        "payment_id",
        "customer_id",
        F.when(is_completed_attempt(), F.col("amount").cast(MONEY_TOTAL)).alias(
            "expected_amount"
        ),
        "payment_date",
        F.col("booked_at").cast("date").alias("booked_day"),
    )
    process_batch = partial(
        _process_batch, addon_fees=addon_fees, is_large=is_large, lanes=lanes
    )
    return Updater(union_by_name([fees, charges]), process_batch)


def billing_status() -> Column:
    """Return the status of a `fee_changes` row: 'billed', 'unbilled' or 'pending'."""
    unmatched_status = F.when(F.col("is_expired"), "unbilled").otherwise("pending")
    return F.when(all_not_null("payment_id"), "billed").otherwise(unmatched_status)


def _process_batch(
    batch: Batch, addon_fees: DataFrame, is_large: Column | None, lanes: int
) -> dict:
    """Match changes to payments, expire old changes and evict state. Idempotent on redelivery."""
    store = batch.store
    change_day = F.unix_date("change_day")
    # A single pass deduplicates changes and reduces all payments to one row with the max booked_day.
    grouped = batch.rows.groupBy("change_id", "subscriber", "monthly_fee", "change_day")
    incoming_df = batch.cache(grouped.agg(F.max("booked_day").alias("booked_day")))
    prev_clocks = (
        _FeedClocks(*store.read("feed_clocks").first())
        if "fee_changes" in store
        else _FeedClocks()
    )
    max_days = F.max(change_day), F.max(F.unix_date("booked_day"))
    clocks = _FeedClocks(
        *incoming_df.agg(*map(F.greatest, max_days, map(F.lit, prev_clocks))).first()
    )

    fees = incoming_df.where(
        all_not_null("change_id") & (change_day >= prev_clocks.changes)
    )
    open_changes = _merge_open_changes(
        batch, _to_pending_changes(fees, addon_fees, is_large)
    )
    charges = batch.rows.where(all_not_null(*_CHARGE_KEY)).select(
        *_CHARGE_KEY, "payment_id"
    )
    charges = batch.with_stored(charges, "held_charges")
    matches_df = batch.cache(
        _match_changes_to_charges(
            open_changes.where(~F.col("is_expired")), charges, is_large, lanes
        )
    )
    reconciled_df = lookup(open_changes, matches_df, on=_CHANGE_KEY).withColumns(
        {
            "was": billing_status(),
            "payment_id": F.least(
                "payment_id", F.when(~F.col("is_expired"), F.col("lowest"))
            ),
            "is_expired": change_day < clocks.payments - BOOKING_DAYS,
        }
    )
    reconciled_df = batch.cache(reconciled_df)

    updated_changes = reconciled_df.select(*open_changes.columns)
    newly_unbilled = reconciled_df.where(
        (billing_status() == "unbilled") & (F.col("was") == "pending")
    )
    can_match_later = (
        F.unix_date(F.least("payment_date", "booked_day")) > clocks.changes
    )
    return {
        "fee_changes": Upsert(updated_changes, ["change_id", "change_day"]),
        "unbilled": Append(newly_unbilled.select("change_id", *_CHANGE_KEY)),
        "open_changes": updated_changes.where(
            ~F.col("is_expired") | (change_day >= clocks.changes)
        ),
        "held_charges": _min_payment_id_per_charge(charges.where(can_match_later)),
        "feed_clocks": create_literal_df(
            store.spark, [clocks], "changes int, payments int"
        ),
    }


def _to_pending_changes(
    fees: DataFrame, addon_fees: DataFrame, is_large: Column | None
) -> DataFrame:
    """Convert new changes to pending `fee_changes` rows."""
    fees = fees.withColumnRenamed("subscriber", "customer_id")
    return lookup_with_hot_keys(
        fees, addon_fees, on=["customer_id"], is_hot=is_large
    ).select(
        "change_id",
        "customer_id",
        (F.col("monthly_fee") + null_to_zero("upsell_fee"))
        .cast(MONEY_TOTAL)
        .alias("expected_amount"),
        "change_day",
        F.lit(None).cast("long").alias("payment_id"),
        F.lit(False).alias("is_expired"),
    )


def _merge_open_changes(batch: Batch, new_changes: DataFrame) -> DataFrame:
    """Union the stored open changes with the new ones, skipping change_ids already present."""
    if "open_changes" in batch.store:
        existing_ids = batch.store.read("open_changes").select("change_id")
        new_changes = new_changes.join(
            shuffled_if_large(existing_ids), "change_id", "left_anti"
        )
    return batch.cache(batch.with_stored(new_changes, "open_changes"))


def _match_changes_to_charges(
    changes: DataFrame, charges: DataFrame, is_large: Column | None, lanes: int
) -> DataFrame:
    """Return the minimum matching payment_id per change key. Only the keys are held in memory."""

    def salt_for(day: Column) -> Column:
        period = F.floor(F.unix_date(day) / CHARGE_DAYS)
        return F.when(
            F.lit(False) if is_large is None else is_large, period % lanes
        ).otherwise(0)

    def days_since_change(column: str) -> Column:
        return F.datediff(column, "change_day")

    if is_large is not None:
        charges = charges.where(~is_large).unionByName(
            _min_payment_id_per_charge(charges.where(is_large))
        )
    join_keys = ["customer_id", "expected_amount", "lane"]
    window_salts = F.array(
        *(salt_for(F.date_add("change_day", days)) for days in (1, CHARGE_DAYS))
    )
    salted_changes = changes.select(
        *_CHANGE_KEY, F.explode(window_salts).alias("lane")
    ).distinct()
    return (
        charges.withColumn("lane", salt_for(F.col("payment_date")))
        .join(
            repartition_by_keys(salted_changes, join_keys, changes.count()).hint(
                "shuffle_hash"
            ),
            join_keys,
        )
        .where(days_since_change("payment_date").between(1, CHARGE_DAYS))
        .where(days_since_change("booked_day").between(1, BOOKING_DAYS))
        .groupBy(*_CHANGE_KEY)
        .agg(F.min("payment_id").alias("lowest"))
    )


def _min_payment_id_per_charge(charges: DataFrame) -> DataFrame:
    return charges.groupBy(*_CHARGE_KEY).agg(F.min("payment_id").alias("payment_id"))
