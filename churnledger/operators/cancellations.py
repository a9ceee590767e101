"""Subscription cancellation windows and cancellation request processing."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.terms import all_not_null, is_churned
from churnledger.operators.skew import left_join, lookup


def compute_cancellation_windows(
    subscriptions: DataFrame, customers: DataFrame, window_end: date = rules.WINDOW_END
) -> DataFrame:
    """Compute the cancellation window for each subscription with a matching customer.

    It starts after the minimum term and ends at the earlier of the contract end and `window_end`.
    """
    max_days = _max_days(window_end).cast("int")
    return subscriptions.join(customers, "customer_id").select(
        "subscription_id",
        "customer_id",
        F.date_add("start_date", rules.MINIMUM_TERM_DAYS).alias("window_start"),
        F.date_add("start_date", max_days).alias("window_end"),
        max_days.alias("max_days"),
        F.coalesce(max_days > rules.MINIMUM_TERM_DAYS, F.lit(False)).alias("eligible"),
    )


def apply_requests(
    subscriptions: DataFrame,
    customers: DataFrame,
    requests: DataFrame,
    window_end: date = rules.WINDOW_END,
) -> DataFrame:
    """Apply each customer's first valid cancellation request and return all subscriptions.

    `window_frac` sets the cancellation date as a fraction of the cancellation window, and
    `request_id` records the applied request. Subscriptions that are already cancelled or have no
    window are unchanged.
    """
    if "request_id" not in subscriptions.columns:
        subscriptions = subscriptions.withColumn("request_id", F.lit(None).cast("long"))
    first_requests = (
        requests.where(_is_valid())
        .groupBy("customer_id")
        .agg(
            F.min("request_id").alias("first"),
            F.min_by("window_frac", "request_id").alias("at"),
        )
    )
    contract_lengths = customers.select("customer_id", "contract_length_months")
    window_days = _max_days(window_end) - rules.MINIMUM_TERM_DAYS
    should_cancel = all_not_null("first") & ~is_churned() & (window_days > 0)
    tenure_days = (rules.MINIMUM_TERM_DAYS + F.floor(F.col("at") * window_days)).cast(
        "int"
    )
    return (
        left_join(subscriptions, contract_lengths, first_requests, on=["customer_id"])
        .withColumns(
            {
                "status": F.when(should_cancel, "cancelled").otherwise(F.col("status")),
                "cancellation_date": F.coalesce(
                    F.when(should_cancel, F.date_add("start_date", tenure_days)),
                    "cancellation_date",
                ),
                "request_id": F.when(should_cancel, F.col("first")).otherwise(
                    F.col("request_id")
                ),
            }
        )
        .select(*subscriptions.columns)
    )


def get_rejected_requests(
    requests: DataFrame, updated_subscriptions: DataFrame
) -> DataFrame:
    """Return the requests not applied to `updated_subscriptions`, with a rejection reason."""
    outcomes = updated_subscriptions.select(
        "customer_id",
        "subscription_id",
        "cancellation_date",
        F.col("request_id").alias("applied"),
    )
    reason = (
        F.when(~_is_valid(), "bad_fraction")
        .when(~all_not_null("subscription_id"), "no_subscription")
        .when(all_not_null("applied"), "superseded")
        .when(is_churned(), "already_cancelled")
        .otherwise("no_window")
    )
    return (
        lookup(requests, outcomes, on=["customer_id"])
        .where(~F.col("request_id").eqNullSafe(F.col("applied")))
        .select(*requests.columns, reason.alias("reason"))
        .distinct()
    )


def _is_valid() -> Column:
    return all_not_null("window_frac") & F.col("window_frac").between(0, 1)


def _max_days(window_end: date) -> Column:
    contract_days = F.col("contract_length_months").cast("long") * rules.CYCLE_DAYS
    observed_days = F.datediff(F.lit(window_end), "start_date")
    has_contract_terms = all_not_null("contract_length_months", "start_date")
    return F.when(has_contract_terms, F.least(contract_days, observed_days))
