"""Customer-level features. Fact tables are aggregated to one row per customer before joining,
which avoids join fan-out and hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.numbers import flag, null_to_zero, total
from churnledger.functions.terms import all_not_null, is_paid
from churnledger.operators.skew import (
    left_join,
    deduplicate_and_transform_by_keys,
    shuffled_if_large,
)
from churnledger.sources.tables import Tables

_FLAG_SOURCES = {"has_ticket": "support_tickets", "has_upsell": "upsells"}


def build_subscribers(
    tables: Tables, flags: Sequence[str] = (), installed: bool = False
) -> DataFrame:
    """Join customers to their subscriptions and, if `installed`, to their installations.

    `flags` may include has_ticket and has_upsell: 1 if the source table has a matching row, else 0.
    """
    subscribers = tables.customers.join(
        shuffled_if_large(tables.subscriptions), "customer_id"
    )
    if installed:
        subscribers = subscribers.join(
            shuffled_if_large(tables.installations), "customer_id"
        )
    for flag_col in flags:
        subscribers = add_presence_flag(
            subscribers, tables[_FLAG_SOURCES[flag_col]], flag_col
        )
    return subscribers


def add_presence_flag(
    customers: DataFrame, facts: DataFrame, flag_col: str
) -> DataFrame:
    """Add a column that is 1 for customers with any row in `facts`, else 0."""
    flagged_ids = facts.select("customer_id").distinct().withColumn(flag_col, F.lit(1))
    return left_join(customers, flagged_ids, on=["customer_id"]).withColumn(
        flag_col, null_to_zero(flag_col)
    )


def sum_addon_fees(upsells: DataFrame) -> DataFrame:
    """Sum deduplicated add-on fees per customer as upsell_fee, regardless of date."""
    return (
        upsells.select("upsell_id", "customer_id", "upsell_monthly_fee")
        .distinct()
        .groupBy("customer_id")
        .agg(F.sum("upsell_monthly_fee").alias("upsell_fee"))
    )


def with_addon_fees(
    customers: DataFrame, upsells: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add upsell_fee (the sum of all add-on fees, regardless of date) and has_upsell.

    Here has_upsell requires a positive total fee, so free add-ons alone do not count.
    The join uses `num_partitions` partitions if given; otherwise Spark chooses the number.
    """
    join_inputs = [customers, sum_addon_fees(upsells)]
    if num_partitions:
        # Repartition both sides, or Spark would shuffle customers to match the fee aggregation.
        join_inputs = [
            df.repartition(num_partitions, "customer_id") for df in join_inputs
        ]
    return left_join(*join_inputs, on=["customer_id"]).withColumns(
        {
            "upsell_fee": null_to_zero("upsell_fee"),
            "has_upsell": flag(F.col("upsell_fee") > 0),
        }
    )


def compute_total_monthly_fees(tables: Tables) -> DataFrame:
    """Compute each customer's add-on fees and total monthly fee, including the subscription."""
    subscribers = tables.customers.join(tables.subscriptions, "customer_id", "left")
    return with_addon_fees(subscribers, tables.upsells).select(
        "customer_id",
        "upsell_fee",
        "has_upsell",
        (F.col("monthly_fee") + F.col("upsell_fee")).alias("total_monthly_fee"),
    )


def count_daily_tickets(tickets: DataFrame) -> DataFrame:
    """Count tickets per customer and day, which bounds the rows per account in later joins."""
    return (
        tickets.where(all_not_null("customer_id", "created_date"))
        .groupBy("customer_id", "created_date")
        .agg(F.count_distinct("ticket_id").alias("tickets"))
    )


def filter_early_ticket_days(
    daily_tickets: DataFrame, customers: DataFrame, days: int
) -> DataFrame:
    """Keep the daily ticket counts from signup through `days` days later."""
    return (
        daily_tickets.join(
            customers.select("customer_id", "signup_date"), "customer_id"
        )
        .where(_is_early(days))
        .drop("signup_date")
    )


def with_early_tickets(
    customers: DataFrame, tickets: DataFrame, days: int = rules.TICKET_DAYS
) -> DataFrame:
    """Add tickets_first_60d: the number of tickets created from signup through `days` days later.

    `customers` must have one row per customer. It is scanned once, and the aggregation reuses the
    join's partitioning.
    """
    passthrough_cols = [
        F.any_value(name).alias(name)
        for name in customers.columns
        if name != "customer_id"
    ]
    early_ticket_count = total(F.when(_is_early(days), F.col("tickets"))).alias(
        "tickets_first_60d"
    )
    joined = customers.join(count_daily_tickets(tickets), "customer_id", "left")
    return joined.groupBy("customer_id").agg(*passthrough_cols, early_ticket_count)


def _is_early(days: int) -> Column:
    return F.datediff("created_date", "signup_date").between(0, days)


def compute_paid_totals(payments: DataFrame) -> DataFrame:
    """Sum deduplicated successful payments per customer as paid_total."""

    def sum_by_customer(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id").agg(F.sum("amount").alias("paid_total"))

    paid = payments.where(is_paid() & all_not_null("customer_id", "amount"))
    paid = paid.select("payment_id", "customer_id", "amount")
    return deduplicate_and_transform_by_keys(
        paid, ["customer_id"], sum_by_customer, "payment_id", sampled=payments
    )
