"""Incremental updates and completeness of monthly payment metrics with late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnledger.functions.dates import month_label, to_month_number
from churnledger.functions.numbers import MONEY_TOTAL, safe_divide, total
from churnledger.functions.terms import all_not_null, is_paid
from churnledger.operators.revenue import filter_paid_payments
from churnledger.operators.series import union_by_name

METRIC_COLUMNS = ["payments_total", "payments_paid", "revenue_paid"]


def compute_batch_totals(payments: DataFrame) -> DataFrame:
    """Aggregate deduplicated payments by booking month (load_month) and payment month."""
    month_exprs = {
        "load_month": to_month_number("booked_at"),
        "year_month": to_month_number("payment_date"),
    }
    return (
        payments.withColumns(month_exprs)
        .select("payment_id", *month_exprs, "amount", is_paid().alias("paid"))
        .distinct()
        .groupBy(*month_exprs)
        .agg(
            F.count("*").alias("payments_total"),
            F.count_if("paid").alias("payments_paid"),
            total(F.when(F.col("paid"), F.col("amount"))).alias("revenue_paid"),
        )
        .withColumns({name: month_label(F.col(name)) for name in month_exprs})
    )


def change_log(batches: DataFrame, stored_metrics: DataFrame) -> DataFrame:
    """Return each affected month's totals after each batch, starting from `stored_metrics`."""
    increments = batches.where(all_not_null("year_month")).withColumn(
        "rows_added", F.col("payments_total")
    )
    cumulative_window = Window.partitionBy("year_month").orderBy(
        F.asc_nulls_first("load_month")
    )
    return (
        union_by_name([increments, stored_metrics])
        .select(
            "load_month",
            "year_month",
            "rows_added",
            *[
                F.sum(name).over(cumulative_window).alias(name)
                for name in METRIC_COLUMNS
            ],
            (F.col("load_month") > F.col("year_month")).alias("is_restatement"),
        )
        .where(all_not_null("load_month"))
        .withColumn("revenue_paid", F.col("revenue_paid").cast(MONEY_TOTAL))
    )


def get_latest_metrics(change_log: DataFrame) -> DataFrame:
    """Return each month's metrics as of the latest batch that updated it."""
    latest_aggs = [F.max_by(name, "load_month").alias(name) for name in METRIC_COLUMNS]
    return change_log.groupBy("year_month").agg(*latest_aggs)


def compute_completeness(payments: DataFrame, cutoff_days: Sequence[int]) -> DataFrame:
    """Compute how much of each month's paid revenue was booked by each cutoff.

    `cutoff_days` lists the cutoffs as days after month end.
    """
    days_late = F.datediff("booked_at", F.last_day("payment_date"))
    is_within_cutoff = F.col("days_late") <= F.col("days_waited")
    booked_revenue = total(F.when(is_within_cutoff, F.col("amount")))
    return (
        filter_paid_payments(payments)
        .withColumns({"month": to_month_number("payment_date"), "days_late": days_late})
        .select("payment_id", "month", "days_late", "amount")
        .distinct()
        .groupBy("month", "days_late")
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
        .withColumn("days_waited", F.explode(F.lit(sorted(set(cutoff_days)))))
        .groupBy(month_label(F.col("month")).alias("year_month"), "days_waited")
        .agg(
            total(F.when(~is_within_cutoff, F.col("payments"))).alias(
                "payments_outstanding"
            ),
            booked_revenue.alias("revenue_booked"),
            safe_divide(booked_revenue, F.sum("amount")).alias("booked_share"),
        )
    )
