"""Subscription tables maintained incrementally from the subscription change stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger.functions.numbers import MONEY_TOTAL, total
from churnledger.operators import amendments
from churnledger.operators.series import union_by_name
from churnledger.operators.skew import lookup
from churnledger.sources.store import Store, Upsert
from churnledger.streaming.updater import Batch, Updater


def initialize_subscription_tables(
    store: Store, subscriptions: DataFrame, customers: DataFrame
) -> None:
    """Seed `subscriptions` and `totals` from the source snapshot, unless they already exist."""
    baseline = _with_region(amendments.to_baseline_changes(subscriptions), customers)
    store.seed(subscriptions=Upsert(baseline, ["subscription_id"]))
    store.seed(totals=_aggregate_totals(_signed_deltas(store.read("subscriptions"), 1)))


def build_subscriptions_updater(
    change_stream: DataFrame, customers: DataFrame
) -> Updater:
    """Build an updater that upserts into `subscriptions` and maintains `totals` by region and status.

    The tables must already be initialized. Totals are adjusted by the delta between each new row
    and the row it replaces, so a batch never aggregates the whole table. Duplicate and stale
    changes replace nothing, so no deduplication state is needed.
    """

    def compute_changes(batch: Batch) -> dict:
        enriched = _with_region(batch.rows, customers)
        existing = batch.store.read("subscriptions", near=batch.rows)
        newer_changes = batch.cache(amendments.get_newer_changes(enriched, existing))
        deltas = union_by_name(
            [
                _signed_deltas(newer_changes, 1),
                _signed_deltas(newer_changes.select("replaces.*"), -1),
            ]
        )
        return {
            "subscriptions": Upsert(
                newer_changes.drop("replaces"), ["subscription_id"]
            ),
            "totals": _aggregate_totals(batch.with_stored(deltas, "totals")),
        }

    return Updater(change_stream, compute_changes)


def _with_region(df: DataFrame, customers: DataFrame) -> DataFrame:
    return lookup(df, customers.select("customer_id", "region"), on=["customer_id"])


def _signed_deltas(df: DataFrame, sign: int) -> DataFrame:
    return df.where(~F.col("is_delete")).select(
        "region",
        "status",
        F.lit(sign).alias("subscriptions"),
        (sign * F.col("monthly_fee")).alias("monthly_fees"),
    )


def _aggregate_totals(contributions: DataFrame) -> DataFrame:
    return (
        contributions.groupBy("region", "status")
        .agg(
            F.sum("subscriptions").alias("subscriptions"),
            total("monthly_fees").cast(MONEY_TOTAL).alias("monthly_fees"),
        )
        .where(F.col("subscriptions") > 0)
    )
