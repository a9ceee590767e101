"""Approximate aggregations using small, mergeable sketches.

Payers are summarised in theta sketches, which support both union and intersection. A sketch
depends only on the set of ids, so duplicates and row order do not affect it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnledger.functions.dates import (
    month_label,
    to_month_number,
    month_start,
    quarter_label,
)
from churnledger.functions.terms import all_not_null, is_paid
from churnledger.operators.revenue import filter_paid_payments
from churnledger.operators.skew import lookup

# 2^14 entries: at most 128 KiB per sketch, exact up to 16,384 payers, 0.8% standard error above.
SKETCH_BITS = 14


def build_payer_sketches(
    payments: DataFrame, customers: DataFrame | None = None
) -> DataFrame:
    """Build a sketch of paying customers per month, and per region if `customers` is given."""
    paid = payments.where(is_paid() & all_not_null("customer_id", "payment_date"))
    group_cols = [to_month_number("payment_date").alias("month")]
    if customers is not None:
        paid = lookup(paid, customers, on=["customer_id"], sampled=payments)
        group_cols.append(F.col("region"))
    return paid.groupBy(*group_cols).agg(
        F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("payers")
    )


def estimate_payers_by_period(regional_sketches: DataFrame) -> DataFrame:
    """Estimate distinct payers per region for each month, quarter and year, and for all time."""
    first_day = month_start(F.col("month"))
    periods = F.array(
        month_label(F.col("month")),
        quarter_label(first_day),
        F.date_format(first_day, "yyyy"),
        F.lit("all"),
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("payers", SKETCH_BITS))
    return (
        regional_sketches.withColumn("period", F.explode(periods))
        .groupBy("period", "region")
        .agg(estimate.alias("paying_customers"))
    )


def estimate_payer_retention(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate how many of each month's payers paid again in each later month.

    The join is over pairs of months, so its cost is bounded by the date range.
    """
    later_months = Window.orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    month_pairs = monthly_sketches.select(
        "month", F.collect_list("month").over(later_months).alias("later")
    )
    payer_count = F.theta_sketch_estimate("payers")
    retained_count = F.theta_sketch_estimate(
        F.theta_intersection("payers", "later_payers")
    )
    return (
        month_pairs.withColumn("later", F.explode("later"))
        .join(monthly_sketches, "month")
        .join(monthly_sketches.toDF("later", "later_payers"), "later")
        .select(
            month_label(F.col("month")).alias("from_month"),
            month_label(F.col("later")).alias("to_month"),
            payer_count.alias("from_payers"),
            F.least(retained_count, payer_count).alias("retained_payers"),
        )
    )


def estimate_amount_quantiles(
    payments: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate monthly percentiles of paid amounts, with relative rank error up to `rank_error`."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        F.col("amount").cast("double"), fractions, round(1 / rank_error)
    )
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "amounts")
    )
    return (
        filter_paid_payments(payments)
        .select("payment_id", to_month_number("payment_date").alias("month"), "amount")
        .distinct()
        .groupBy("month")
        .agg(F.count("*").alias("payments"), quantiles.alias("amounts"))
        .select("month", "payments", exploded_quantiles.alias("percentile", "amount"))
        .select(
            month_label(F.col("month")).alias("year_month"),
            "percentile",
            "payments",
            "amount",
        )
    )
