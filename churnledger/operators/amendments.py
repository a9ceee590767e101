"""Subscription change data capture (CDC): current state, history and point-in-time terms.

Changes arrive out of order. They apply in `changed_at` order, and the higher `change_id` wins ties.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger.functions.numbers import safe_divide
from churnledger.operators.ordered import (
    RangeSlices,
    following,
    previous_non_null,
    running_total,
    scan,
)
from churnledger.operators.series import union_by_name
from churnledger.sources.schemas import FEED_SCHEMAS

CHANGE_ORDER = ["changed_at", "change_id"]


def to_baseline_changes(subscriptions: DataFrame) -> DataFrame:
    """Convert stored subscriptions to change feed records that sort before any real change.

    The current state retains each subscription's latest change, including deletes, so that
    stale late-arriving changes can be detected and ignored.
    """
    return subscriptions.withColumn("is_delete", F.lit(False)).to(
        FEED_SCHEMAS["subscription_changes"]
    )


def get_newer_changes(changes: DataFrame, current_state: DataFrame) -> DataFrame:
    """Return each subscription's latest change if it is newer than its row in `current_state`.

    The superseded row is returned in the `replaces` column.
    """
    existing = current_state.select(
        "subscription_id", F.struct(*current_state.columns).alias("replaces")
    )
    existing_sort_key = F.struct(
        *[F.col("replaces")[name].alias(name) for name in CHANGE_ORDER]
    )
    return (
        _get_latest_changes(changes, "subscription_id")
        .join(existing, "subscription_id", "left")
        .where(F.struct(*CHANGE_ORDER) > existing_sort_key)
        .select(*current_state.columns, "replaces")
    )


def build_history(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the SCD Type 2 history of each subscription's fee, status and cancellation date.

    A change that alters no tracked column extends the current period, and a delete closes it.
    `extra_columns` are taken from the change that opened the period.
    """
    tracked_columns = ["monthly_fee", "status", "cancellation_date"]
    state = F.struct("is_delete", *tracked_columns)
    slices = RangeSlices(changes, ["subscription_id"], ["changed_at"])
    effective_changes = slices.assign(
        _get_latest_changes(changes, "subscription_id", "changed_at")
    )
    transitions = slices.scan(effective_changes, before=previous_non_null(state)).where(
        ~state.eqNullSafe(F.col("before"))
    )
    periods = slices.scan(
        transitions,
        version=running_total((~F.col("is_delete")).cast("int")),
        valid_to=following(F.col("changed_at")),
    )
    return periods.where(~F.col("is_delete")).select(
        "subscription_id",
        F.col("version").cast("int"),
        *extra_columns,
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        *tracked_columns,
    )


def compute_churn_after_fee_change(
    changes: DataFrame, subscriptions: DataFrame, window_end: date, follow_up_days: int
) -> DataFrame:
    """Compute the churn rate within `follow_up_days` of a fee increase, decrease or unchanged fee.

    Each timeline starts with the stored row, and each change is compared with the previous row.
    A change is included if the subscription was active, both fees are non-null, the change sets
    no cancellation date and its follow-up period ends by `window_end`. The churn date is the
    earlier of the stored cancellation date and the next one in the feed. Deletes are not churn.
    """
    not_deleted = ~F.col("is_delete")
    fee = F.when(not_deleted, F.col("monthly_fee"))
    end_date = F.when(not_deleted, F.col("cancellation_date"))
    slices = RangeSlices(changes, ["subscription_id"], ["changed_at"])
    effective_changes = _get_latest_changes(changes, "subscription_id", "changed_at")
    timeline = slices.scan(
        slices.assign(
            union_by_name([to_baseline_changes(subscriptions), effective_changes])
        ),
        before=previous_non_null(F.struct(fee.alias("fee"), end_date.alias("ends"))),
        stored_end=previous_non_null(F.when(F.col("change_id").isNull(), end_date)),
        next_end=following(end_date),
    )

    fee_delta = fee - F.col("before.fee")
    change_date = F.col("changed_at").cast("date")
    already_ended = (F.least("stored_end", "before.ends") <= change_date) | (
        F.col("next_end") < change_date
    )
    direction = (
        F.when(fee_delta > 0, "raised")
        .when(fee_delta < 0, "cut")
        .otherwise("unchanged")
    )
    churn_count = F.count_if(
        F.datediff(F.least("stored_end", "next_end"), change_date) <= follow_up_days
    )
    return (
        timeline.where(
            fee_delta.isNotNull() & end_date.isNull() & ~already_ended.eqNullSafe(True)
        )
        .where(change_date <= window_end - timedelta(days=follow_up_days))
        .groupBy(direction.alias("direction"))
        .agg(
            F.count("*").alias("changes"),
            safe_divide(F.sum(fee_delta), F.count("*")).alias("avg_fee_change"),
            churn_count.alias("followed_by_churn"),
            (churn_count / F.count("*")).alias("churn_rate"),
        )
    )


def join_terms_as_of_payment(
    payments: DataFrame, changes: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """As-of join each payment to the fee and status in effect at the end of its payment date.

    Terms and payments are unioned into one timeline per customer and the terms are forward-filled,
    which avoids joining each payment to all of an account's changes. The stored subscription is
    undated, so it sorts first and applies until the first change.
    """
    terms = F.struct("terms_source", "change_id", "monthly_fee", "status")
    stored_terms = subscriptions.withColumn("terms_source", F.lit("stored"))
    amended_terms = changes.withColumns(
        {
            "terms_source": F.when(F.col("is_delete"), "deleted").otherwise("change"),
            "payment_date": F.col("changed_at").cast("date"),
            "monthly_fee": F.when(~F.col("is_delete"), F.col("monthly_fee")),
            "status": F.when(~F.col("is_delete"), F.col("status")),
        }
    )
    # Terms rows have a null payment_id and nulls sort first, so they precede same-day payments.
    order_by = ["payment_date", "payment_id", *CHANGE_ORDER]
    timeline = union_by_name([stored_terms, amended_terms, payments]).select(
        "customer_id", *order_by, "terms_source", "monthly_fee", "status"
    )
    effective_terms = previous_non_null(F.when(F.col("payment_id").isNull(), terms))
    return (
        scan(
            timeline, ["customer_id"], order_by, distinct=True, in_force=effective_terms
        )
        .where(F.col("payment_id").isNotNull())
        .select("payment_id", "customer_id", "payment_date", "in_force.*")
        .fillna({"terms_source": "none"})
    )


def _get_latest_changes(changes: DataFrame, *keys: str) -> DataFrame:
    value_columns = [name for name in changes.columns if name not in keys]
    latest_change = F.max_by(F.struct(*value_columns), F.struct(*CHANGE_ORDER))
    return (
        changes.groupBy(*keys).agg(latest_change.alias("last")).select(*keys, "last.*")
    )
