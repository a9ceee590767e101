"""The four analytical views. Rows are used as stored, with no deduplication or text cleaning."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.dates import month_label, to_month_number
from churnledger.functions.numbers import flag, null_to_zero, total
from churnledger.functions.terms import is_churned, is_paid
from churnledger.operators.customers import add_presence_flag
from churnledger.operators.skew import estimate_bucket_count, left_join, lookup
from churnledger.sources.tables import Tables
from churnledger.sources.workspace import run_concurrently, copy_into_buckets

PROFILE_COLUMNS = (
    "region",
    "age_group",
    "acquisition_channel",
    "contract_length_months",
)


def customer_base(
    tables: Tables, as_of: date | None = None, num_buckets: int | None = None
) -> DataFrame:
    """Return each customer's profile, subscription, installation, recent tickets and add-on flag.

    Recent tickets are those from 60 days before `as_of` (today by default) onwards.
    Pass `num_buckets` if customers, subscriptions and installations are bucketed by customer_id.
    """
    reference_date = F.current_date() if as_of is None else F.lit(as_of)
    recent_tickets = (
        tables.support_tickets.where(
            F.col("created_date") >= F.date_sub(reference_date, rules.TICKET_DAYS)
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("tickets"), F.avg("resolution_time_hours").alias("hours")
        )
    )
    addon_buyers = tables.upsells
    if num_buckets:
        # Match the bucket count, or Spark may shuffle the bucketed tables to match the
        # partitioning of these two small aggregates.
        recent_tickets = recent_tickets.repartition(num_buckets, "customer_id")
        addon_buyers = (
            addon_buyers.select("customer_id")
            .distinct()
            .repartition(num_buckets, "customer_id")
        )
    joined_df = left_join(
        tables.customers,
        tables.subscriptions,
        tables.installations,
        recent_tickets,
        on=["customer_id"],
    )
    return add_presence_flag(joined_df, addon_buyers, "has_upsell").select(
        "customer_id",
        "signup_date",
        *PROFILE_COLUMNS,
        "subscription_id",
        F.col("start_date").alias("subscription_start_date"),
        "monthly_fee",
        F.col("status").alias("subscription_status"),
        "cancellation_date",
        flag(is_churned()).alias("is_churned"),
        F.col("completed_date").alias("install_date"),
        F.col("installation_delay_days").alias("install_delay_days"),
        null_to_zero("tickets").alias("tickets_60d"),
        F.col("hours").alias("avg_resolution_time_hours_60d"),
        "has_upsell",
    )


def payments_enriched(tables: Tables, num_buckets: int | None = None) -> DataFrame:
    """Enrich every payment with the customer's profile and current subscription state.

    Pass `num_buckets` if customers and subscriptions are bucketed by customer_id.
    """
    payment_columns = (
        "payment_id",
        "customer_id",
        "payment_date",
        "amount",
        "payment_status",
    )
    dimensions = tables.customers, tables.subscriptions
    joined_df = lookup(
        tables.payments.select(*payment_columns),
        *dimensions,
        on=["customer_id"],
        buckets=num_buckets,
    )
    return joined_df.select(
        *payment_columns,
        *PROFILE_COLUMNS,
        "subscription_id",
        "monthly_fee",
        F.col("status").alias("subscription_status"),
        "cancellation_date",
        flag(is_churned()).alias("is_churned"),
    )


def churn_drivers(
    tables: Tables, as_of: date | None = None, num_buckets: int | None = None
) -> DataFrame:
    """Select nine features and the churn label for each customer from `customer_base`."""
    return customer_base(tables, as_of, num_buckets).select(
        "customer_id",
        *PROFILE_COLUMNS,
        "install_delay_days",
        "tickets_60d",
        "avg_resolution_time_hours_60d",
        "has_upsell",
        "monthly_fee",
        "is_churned",
    )


def monthly_kpis(tables: Tables) -> DataFrame:
    """Aggregate paid revenue, payment counts and cancellations for each month with payments."""
    monthly_payments = tables.payments.groupBy(
        to_month_number("payment_date").alias("month")
    ).agg(
        total(F.when(is_paid(), F.col("amount"))).alias("revenue_paid"),
        F.count("*").alias("payments_total"),
        F.count_if(is_paid()).alias("payments_paid"),
    )
    monthly_churn = tables.subscriptions.groupBy(
        to_month_number("cancellation_date").alias("month")
    ).count()
    return monthly_payments.join(monthly_churn, "month", "left").select(
        month_label(F.col("month")).alias("year_month"),
        "revenue_paid",
        "payments_total",
        "payments_paid",
        null_to_zero("count").alias("churned_customers"),
    )


def register_views(tables: Tables, as_of: date | None = None) -> dict[str, DataFrame]:
    """Register the four views as temp views for spark.sql, replacing existing definitions."""
    views = _build_views(tables, as_of)
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def build_bucketed_views(
    tables: Tables, as_of: date | None = None
) -> dict[str, DataFrame] | None:
    """Build the four views on bucketed tables for full scans; return None if the data is too small.

    Three views join on customer_id, and each would otherwise shuffle its inputs separately. The
    tables are written once, compressed and bucketed by that key, and reused by all the joins.
    """
    num_buckets = estimate_bucket_count(
        tables.payments.sparkSession, tables.payments.count()
    )
    if num_buckets is None:
        return None
    join_inputs = {
        name: tables[name] for name in ("customers", "subscriptions", "installations")
    }
    bucketed_tables = run_concurrently(
        lambda _, df: copy_into_buckets(df, "customer_id", num_buckets), join_inputs
    )
    return _build_views(
        Tables.of(**tables.core() | bucketed_tables), as_of, num_buckets
    )


def _build_views(
    tables: Tables, as_of: date | None, num_buckets: int | None = None
) -> dict[str, DataFrame]:
    return {
        "v_customer_base": customer_base(tables, as_of, num_buckets),
        "v_payments_enriched": payments_enriched(tables, num_buckets),
        "v_churn_drivers": churn_drivers(tables, as_of, num_buckets),
        "v_monthly_kpis": monthly_kpis(tables),
    }
