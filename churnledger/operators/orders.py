"""Validate signups and add-on orders and convert them to subscriptions and upsells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger.functions.terms import all_not_null
from churnledger.operators.customers import add_presence_flag
from churnledger.operators.ordered import number_rows
from churnledger.operators.series import union_by_name
from churnledger.operators.skew import lookup
from churnledger.sources.schemas import CORE_SCHEMAS


def create_subscriptions(priced_signups: DataFrame) -> DataFrame:
    """Create one active subscription per signup, starting on the signup date.

    The customer ID is reused as the subscription ID.
    """
    return priced_signups.select(
        F.col("customer_id").alias("subscription_id"),
        "customer_id",
        F.col("signup_date").alias("start_date"),
        "monthly_fee",
        F.lit("active").alias("status"),
        F.lit(None).cast("date").alias("cancellation_date"),
    )


def validate_signups(
    priced_signups: DataFrame, customers: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Add each signup's outcome: 'exists', 'undated', 'unpriced' or, if valid, 'opened'.

    The customer ID is reused as the subscription ID, so it must not already exist as either.
    """
    used_id = F.explode(F.array("customer_id", "subscription_id")).alias("customer_id")
    existing_ids = union_by_name(
        [customers.select("customer_id"), subscriptions.select(used_id)]
    )
    outcome = (
        F.when(F.col("is_taken") == 1, "exists")
        .when(~all_not_null("signup_date"), "undated")
        .when(~all_not_null("monthly_fee"), "unpriced")
        .otherwise("opened")
    )
    flagged_signups = add_presence_flag(priced_signups, existing_ids, "is_taken")
    return flagged_signups.withColumn("outcome", outcome).drop("is_taken")


def validate_addon_orders(
    priced_orders: DataFrame, customer_ids: DataFrame, upsells: DataFrame
) -> DataFrame:
    """Add each order's outcome, booking each add-on at most once per customer.

    The earliest valid order per customer and add-on is 'booked' and the rest are 'duplicate'.
    If an existing upsell references an order by order_id, that order remains the booked one.
    is_new flags booked orders that are not yet in `upsells`.
    """
    addon_keys = ["customer_id", "upsell_type"]
    existing_addons = upsells.select(
        *addon_keys,
        F.col("order_id").isNull().alias("is_owned"),
        F.col("order_id").alias("booked_by")
    )
    sort_key = F.when(all_not_null("order_date"), F.struct("order_date", "order_id"))
    addon_summary = (
        union_by_name([priced_orders, existing_addons])
        .groupBy(*addon_keys)
        .agg(
            F.count("upsell_monthly_fee").alias("priced_orders"),
            F.bool_or("is_owned").alias("is_owned"),
            F.min("booked_by").alias("booked_by"),
            F.min(sort_key).alias("earliest"),
        )
        .where(F.col("priced_orders") > 0)
    )
    outcome = (
        F.when(~all_not_null("upsell_monthly_fee"), "unknown_type")
        .when(~F.col("is_known").eqNullSafe(1), "unknown_customer")
        .when(~all_not_null("order_date"), "undated")
        .when(F.col("is_owned"), "owned")
        .when(
            F.col("order_id") == F.coalesce("booked_by", "earliest.order_id"), "booked"
        )
        .otherwise("duplicate")
    )
    is_new = (outcome == "booked") & ~all_not_null("booked_by")
    return (
        lookup(
            priced_orders,
            add_presence_flag(addon_summary, customer_ids, "is_known"),
            on=addon_keys,
        )
        .select(
            *priced_orders.columns, outcome.alias("outcome"), is_new.alias("is_new")
        )
        .distinct()
    )


def to_upsells(priced_orders: DataFrame, id_offset: int = 0) -> DataFrame:
    """Convert orders to upsells, keeping their order_id.

    Upsell IDs start at `id_offset` + 1 and are assigned in (customer_id, order_id) order.
    """
    numbered = number_rows(priced_orders, ["customer_id", "order_id"], "upsell_id")
    return (
        numbered.withColumn("upsell_id", F.col("upsell_id") + id_offset)
        .withColumnRenamed("order_date", "upsell_date")
        .select(*CORE_SCHEMAS["upsells"].names, "order_id")
    )
