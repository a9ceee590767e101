"""Paid revenue by segment, cohort and period, computed from deduplicated payments."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.dates import (
    month_end,
    month_label,
    month_number,
    to_month_number,
    month_start,
)
from churnledger.functions.numbers import (
    null_to_zero,
    integer_divide,
    safe_divide,
    total,
)
from churnledger.functions.terms import all_not_null, is_paid
from churnledger.operators.customers import compute_paid_totals
from churnledger.operators.ordered import group_total, running_total, scan
from churnledger.operators.series import fill_gaps, union_by_name, explode_range
from churnledger.operators.skew import (
    lookup_with_hot_keys,
    deduplicate_and_transform_by_keys,
    shuffled_if_large,
    estimate_task_count,
)
from churnledger.sources.workspace import materialize


def filter_paid_payments(payments: DataFrame) -> DataFrame:
    """Filter to paid payments with a non-null date and amount. Duplicates are not removed."""
    return payments.where(is_paid() & all_not_null("payment_date", "amount"))


def aggregate_paid_by_customer(
    payments: DataFrame,
    customers: DataFrame,
    condition: Column | bool = True,
    **periods: Column
) -> DataFrame:
    """Count and sum the paid payments matching `condition` per customer and period.

    The result is left-joined to `customers` to add the customer attributes.
    """

    def aggregate_and_join(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("customer_id", *periods)
            .agg(F.count("*").alias("payments"), F.sum("amount").alias("revenue_paid"))
            .join(shuffled_if_large(customers), "customer_id", "left")
        )

    paid_payments = (
        filter_paid_payments(payments).where(F.lit(condition)).withColumns(periods)
    )
    paid_payments = paid_payments.select(
        "payment_id", "customer_id", "amount", *periods
    )
    return deduplicate_and_transform_by_keys(
        paid_payments,
        ["customer_id"],
        aggregate_and_join,
        "payment_id",
        payments,
        joined_size=customers.count(),
    )


def aggregate_by_segment(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up revenue and payers by month, region and channel, with subtotals and a grand total.

    Each customer has one region and one channel, so payer counts are additive within a month.
    Only the grand total needs a separate distinct count.
    """
    segment_totals = (
        aggregate_paid_by_customer(
            payments, customers, month=to_month_number("payment_date")
        )
        .groupBy("month", "region", "acquisition_channel")
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("revenue_paid").alias("revenue_paid"),
            F.count("customer_id").alias("payers"),
        )
    )
    depth = F.col("depth")
    rollup_levels = segment_totals.select(
        "*",
        F.posexplode(F.lit(["total", "month", "region", "channel"])).alias(
            "depth", "level"
        ),
    ).withColumns(
        {
            "payers": F.when(depth >= 1, F.col("payers")),
            "year_month": F.when(depth >= 1, month_label(F.col("month"))),
            "region": F.when(depth >= 2, F.col("region")),
            "acquisition_channel": F.when(depth >= 3, F.col("acquisition_channel")),
        }
    )
    total_payers = filter_paid_payments(payments).agg(
        F.lit("total").alias("level"), F.count_distinct("customer_id").alias("payers")
    )
    return (
        union_by_name([rollup_levels, total_payers])
        .groupBy("level", "year_month", "region", "acquisition_channel")
        .agg(
            *[
                total(name).alias(name)
                for name in ("payments", "revenue_paid", "payers")
            ]
        )
        .withColumn(
            "revenue_per_payer", safe_divide(F.col("revenue_paid"), F.col("payers"))
        )
    )


def compute_growth_by_region(
    payments: DataFrame,
    customers: DataFrame,
    window_start: date = rules.WINDOW_START,
    window_end: date = rules.WINDOW_END,
) -> DataFrame:
    """Compute monthly revenue per region, with MoM growth, YoY growth and a year-to-date total."""
    in_window = F.col("payment_date").between(window_start, window_end)
    monthly_revenue = (
        aggregate_paid_by_customer(
            payments, customers, in_window, month=to_month_number("payment_date")
        )
        .groupBy("region", "month")
        .agg(F.sum("revenue_paid").alias("revenue_paid"))
    )
    first_month = F.lit(month_number(window_start))
    last_month = F.lit(month_number(window_end))
    ytd_window = Window.partitionBy(
        "region", integer_divide(F.col("month"), 12)
    ).orderBy("month")

    def compute_growth(lag_months: int) -> Column:
        prior_revenue = F.lag("revenue_paid", lag_months).over(
            Window.partitionBy("region").orderBy("month")
        )
        return safe_divide(F.col("revenue_paid") - prior_revenue, prior_revenue)

    return fill_gaps(
        monthly_revenue, ["region"], "month", first_month, last_month
    ).select(
        "region",
        month_label(F.col("month")).alias("year_month"),
        "revenue_paid",
        compute_growth(1).alias("mom_growth"),
        compute_growth(12).alias("yoy_growth"),
        F.sum("revenue_paid").over(ytd_window).alias("year_to_date"),
    )


def compute_cohort_curve(
    payments: DataFrame, customers: DataFrame, window_end: date = rules.WINDOW_END
) -> DataFrame:
    """Compute monthly cumulative revenue per customer for each signup month and channel."""
    cohort_keys = ["cohort", "acquisition_channel"]
    cohort_customers = customers.withColumn("cohort", to_month_number("signup_date"))
    max_offset = month_number(window_end) - F.col("cohort")
    revenue = aggregate_paid_by_customer(
        payments, cohort_customers, month=to_month_number("payment_date")
    ).select(
        *cohort_keys,
        (F.col("month") - F.col("cohort")).alias("month_offset"),
        "revenue_paid"
    )
    signups = cohort_customers.select(
        *cohort_keys, F.lit(0).alias("month_offset"), "customer_id"
    )
    cohort_totals = (
        union_by_name([revenue, signups])
        .where(F.col("month_offset").between(0, max_offset))
        .groupBy(*cohort_keys, "month_offset")
        .agg(
            F.count("customer_id").alias("joined"),
            total("revenue_paid").alias("revenue_paid"),
        )
    )
    cohort_window = Window.partitionBy(*cohort_keys)
    cohort_size = F.sum("joined").over(cohort_window)
    cumulative_revenue = F.sum("revenue_paid").over(
        cohort_window.orderBy("month_offset")
    )
    return fill_gaps(
        cohort_totals, cohort_keys, "month_offset", F.lit(0), max_offset
    ).select(
        month_label(F.col("cohort")).alias("cohort_month"),
        "acquisition_channel",
        "month_offset",
        cohort_size.alias("cohort_size"),
        "revenue_paid",
        safe_divide(cumulative_revenue, cohort_size).alias("cumulative_per_customer"),
    )


def compute_recognized_revenue(
    payments: DataFrame, service_days: int = rules.CYCLE_DAYS
) -> DataFrame:
    """Compute collected, recognized and deferred revenue per month.

    Each payment is recognized on a straight-line basis over `service_days`. Payments on the same
    date share a schedule, so they are aggregated by day before being allocated to months.
    """
    daily_totals = (
        filter_paid_payments(payments)
        .select("payment_id", "payment_date", "amount")
        .distinct()
        .groupBy("payment_date")
        .agg(F.sum("amount").alias("amount"))
    )
    amount, month = F.col("amount"), F.col("month")
    service_start = F.col("payment_date")
    service_end = F.date_add("payment_date", service_days - 1)
    period_end = F.least(service_end, month_end(month))
    recognized_days = (
        F.datediff(period_end, F.greatest(service_start, month_start(month))) + 1
    )

    def prorate_revenue(days: Column) -> Column:
        return safe_divide(F.sum(amount * days), F.lit(service_days))

    return (
        daily_totals.withColumn(
            "month",
            explode_range(to_month_number(service_start), to_month_number(service_end)),
        )
        .groupBy(month_label(month).alias("year_month"))
        .agg(
            total(F.when(to_month_number(service_start) == month, amount)).alias(
                "collected"
            ),
            prorate_revenue(recognized_days).alias("recognized"),
            prorate_revenue(F.datediff(service_end, period_end)).alias("deferred"),
        )
    )


def compute_value_deciles(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank all customers into exact deciles by total paid and summarize each decile."""
    paid_totals = compute_paid_totals(payments)
    customer_count = customers.count()
    customer_values = lookup_with_hot_keys(
        customers, paid_totals, on=["customer_id"], is_hot=None, size=customer_count
    )
    customer_values = materialize(
        customer_values.select("customer_id", null_to_zero("paid_total").alias("value"))
    )
    ranked = scan(
        customer_values.withColumn("highest_first", -F.col("value")),
        [],
        ["highest_first", "customer_id"],
        tasks=estimate_task_count(customers.sparkSession, customer_count),
        rank=running_total(F.lit(1)),
        size=group_total(F.lit(1)),
    )
    decile = integer_divide(10 * (F.col("rank") - 1), F.col("size")) + 1
    decile_stats = ranked.groupBy(decile.cast("int").alias("decile")).agg(
        F.count("*").alias("customers"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("total_value"),
    )
    global_window = (
        Window.partitionBy()
    )  # At most ten rows, so a single partition is safe.
    cumulative_value = F.sum("total_value").over(global_window.orderBy("decile"))
    grand_total = F.sum("total_value").over(global_window)
    return decile_stats.withColumn(
        "cumulative_share", safe_divide(cumulative_value, grand_total)
    )
