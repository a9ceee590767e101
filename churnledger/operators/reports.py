"""Standard management reports.

Rows are counted as stored, without deduplication. Revenue covers all charges, including failed
payments, unless `paid_only` is set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnledger.functions.dates import month_label, to_month_number
from churnledger.functions.numbers import (
    bitmap_word_index,
    bitmap_bit_mask,
    to_decimal,
    flag,
    percent,
    total,
)
from churnledger.functions.terms import delay_bucket, is_churned, is_paid
from churnledger.operators.customers import build_subscribers
from churnledger.operators.series import combine_metrics, union_by_name
from churnledger.operators.skew import shuffled_if_large
from churnledger.sources.tables import Tables


def table_row_counts(tables: Tables) -> DataFrame:
    """Count the rows in each core table."""
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"))
        for name, df in tables.core().items()
    )


def kpi_snapshot(tables: Tables, paid_only: bool = False) -> DataFrame:
    """Return the headline KPIs as a single row.

    Churn is a percentage of subscriptions; the other rates are percentages of customers.
    """
    delay_col = "installation_delay_days"
    mean_delay = F.try_divide(to_decimal(F.sum(delay_col)), F.count(delay_col))
    metrics = combine_metrics(
        [
            tables.customers.agg(F.count("*").alias("total")),
            tables.subscriptions.agg(_churn_percent().alias("churn_pct")),
            tables.installations.agg(mean_delay.alias(delay_col)),
            tables.support_tickets.agg(
                F.count_distinct("customer_id").alias("with_tickets")
            ),
            tables.upsells.agg(F.count_distinct("customer_id").alias("with_upsells")),
            _charges(tables, paid_only).agg(F.sum("amount").alias("total_revenue")),
        ]
    )
    return metrics.select(
        "total",
        "churn_pct",
        F.round(delay_col, 2).alias("avg_delay"),
        percent(F.col("with_tickets"), F.col("total")).alias("ticket_rate_pct"),
        percent(F.col("with_upsells"), F.col("total")).alias("upsell_rate_pct"),
        "total_revenue",
    )


def churn_by_install_delay(tables: Tables) -> DataFrame:
    """Compute the churn rate per installation delay bucket, highest first."""
    installed = tables.subscriptions.join(
        shuffled_if_large(tables.installations), "customer_id"
    )
    return _aggregate_churn(
        installed.withColumn("delay_group", delay_bucket(" days")), "delay_group"
    )


def churn_by_ticket(tables: Tables) -> DataFrame:
    """Compute the churn rate for subscribers with and without a support ticket."""
    return _aggregate_churn(build_subscribers(tables, ["has_ticket"]), "has_ticket")


def churn_by_upsell(tables: Tables) -> DataFrame:
    """Compute the churn rate for subscribers with and without an add-on."""
    return _aggregate_churn(build_subscribers(tables, ["has_upsell"]), "has_upsell")


def churn_driver_matrix(tables: Tables) -> DataFrame:
    """Compute the churn rate by ticket flag, add-on flag and installation delay, highest first."""
    flag_cols = ["has_ticket", "has_upsell"]
    installed = build_subscribers(tables, flag_cols, installed=True)
    return _aggregate_churn(
        installed.withColumn("delay_bucket", delay_bucket()), *flag_cols, "delay_bucket"
    )


def monthly_revenue(tables: Tables, paid_only: bool = False) -> DataFrame:
    """Compute revenue and the exact distinct count of customers charged per month.

    Customers are counted with bitmaps, so adjacent IDs share a row in the shuffle.
    """
    customer_id = F.col("customer_id")
    return (
        _charges(tables, paid_only)
        .groupBy(
            to_month_number("payment_date").alias("month"),
            bitmap_word_index(customer_id),
        )
        .agg(
            F.sum("amount").alias("amount"),
            F.bit_or(bitmap_bit_mask(customer_id)).alias("bits"),
        )
        .groupBy("month")
        .agg(
            F.sum("amount").alias("monthly_revenue"),
            total(F.bit_count("bits")).alias("paying_customers"),
        )
        .orderBy("month")
        .withColumn("month", month_label(F.col("month")))
    )


def top_lifetime_value(
    tables: Tables, limit: int = 20, paid_only: bool = False
) -> DataFrame:
    """Return the customers with the highest charges to date, breaking ties by lowest ID."""
    return (
        _charges(tables, paid_only)
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("lifetime_value"))
        .orderBy(F.desc_nulls_last("lifetime_value"), F.asc_nulls_last("customer_id"))
        .limit(limit)
    )


def summarize_dataset(tables: Tables) -> DataFrame:
    """Return table row counts and four unrounded summary metrics.

    Churn here is based on subscription status rather than cancellation date.
    """
    extra_aggs = {
        "subscriptions": [
            F.avg(flag(F.col("status") == "cancelled")).alias("churn_rate")
        ],
        "installations": [F.avg("installation_delay_days").alias("avg_delay_days")],
        "support_tickets": [
            F.count_distinct("customer_id").alias("with_support_tickets")
        ],
        "upsells": [F.count_distinct("customer_id").alias("with_upsells")],
    }

    def compute_customer_share(table: str) -> Column:
        return F.when(F.col(table) == 0, 0.0).otherwise(
            F.try_divide(f"with_{table}", "customers")
        )

    core_tables = tables.core()
    metrics = combine_metrics(
        df.agg(F.count("*").alias(name), *extra_aggs.get(name, []))
        for name, df in core_tables.items()
    )
    return metrics.select(
        *core_tables,
        "churn_rate",
        "avg_delay_days",
        compute_customer_share("support_tickets").alias("customers_with_tickets_60d"),
        compute_customer_share("upsells").alias("upsell_adopters"),
    )


def _charges(tables: Tables, paid_only: bool) -> DataFrame:
    return tables.payments.where(is_paid()) if paid_only else tables.payments


def _churn_percent() -> Column:
    return percent(F.count_if(is_churned()), F.count("*"))


def _aggregate_churn(subscriptions: DataFrame, *keys: str) -> DataFrame:
    return (
        subscriptions.groupBy(*keys)
        .agg(F.count("*").alias("customers"), _churn_percent().alias("churn_rate_pct"))
        .orderBy(F.desc("churn_rate_pct"), *keys)
    )
