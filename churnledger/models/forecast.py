"""A damped-trend forecast of each region's paid revenue."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.dates import (
    month_end,
    month_label,
    month_number,
    to_month_number,
    month_start,
)
from churnledger.functions.numbers import null_to_zero, integer_divide, total
from churnledger.functions.terms import all_not_null
from churnledger.operators.pricing import PriceList
from churnledger.operators.revenue import aggregate_paid_by_customer
from churnledger.operators.series import fill_gaps, union_by_name, explode_range
from churnledger.sources.tables import Tables
from churnledger.sources.workspace import materialize

# The trend is fitted to all history, with weights that decay by 20% per cycle of age. The
# level is estimated from the latest cycles, and the trend is damped by 5% per cycle ahead.
MEMORY, LEVEL_CYCLES, DAMPING = 0.8, 2, 0.95


def forecast_regional_revenue(
    tables: Tables, prices: PriceList, cutoff: date, months: int
) -> DataFrame:
    """Return forecast and actual revenue per listed region for the months after the cutoff month.

    History is bucketed into billing cycles counted back from the cutoff, because each
    subscription is charged once per cycle, whereas calendar months differ in length.
    """
    first_month = month_number(cutoff) + 1
    last_month = month_number(cutoff) + months
    days_ago = F.datediff(F.lit(cutoff), "payment_date")
    is_history = days_ago >= 0
    in_horizon = to_month_number("payment_date").between(first_month, last_month)
    regions = prices.listed("region", "region").select("region")
    revenue = materialize(
        aggregate_paid_by_customer(
            tables.payments,
            tables.customers,
            is_history | in_horizon,
            cycle=F.when(is_history, -integer_divide(days_ago, rules.CYCLE_DAYS)),
            month=F.when(in_horizon, to_month_number("payment_date")),
        )
        .groupBy("region", "cycle", "month")
        .agg(F.sum("revenue_paid").cast("double").alias("revenue"))
        .join(regions, "region", "left_semi")
    )
    actuals = (
        union_by_name(
            [
                regions.withColumn(
                    "month", explode_range(F.lit(first_month), F.lit(last_month))
                ),
                revenue,
            ]
        )
        .where(all_not_null("month"))
        .groupBy("region", "month")
        .agg(total("revenue").alias("actual_revenue"))
    )

    month = F.col("month")
    cycles_in_month = (
        F.datediff(month_end(month), month_start(month)) + 1
    ) / rules.CYCLE_DAYS
    cycles_ahead = (
        F.datediff(month_end(month), F.lit(cutoff)) / rules.CYCLE_DAYS
        + (1 - cycles_in_month) / 2
    )
    damped_cycles = DAMPING * (1 - DAMPING**cycles_ahead) / (1 - DAMPING)
    forecast = (F.col("level") + F.col("trend") * damped_cycles) * cycles_in_month
    return actuals.join(_estimate_level_and_trend(revenue), "region", "left").select(
        "region",
        month_label(month).alias("year_month"),
        "actual_revenue",
        F.greatest(F.round(forecast, 2), F.lit(0.0)).alias("forecast_revenue"),
    )


def _estimate_level_and_trend(revenue: DataFrame) -> DataFrame:
    """Estimate each region's latest revenue level and its per-cycle trend since first revenue."""
    cycle, paid = F.col("cycle"), F.col("revenue")
    history = revenue.where(all_not_null("cycle")).drop("month")

    def ewma(value: Column) -> Column:
        return F.sum(value * MEMORY**-cycle) / F.sum(MEMORY**-cycle)

    covariance = ewma(cycle * paid) - ewma(cycle) * ewma(paid)
    trend = null_to_zero(F.try_divide(covariance, ewma(cycle**2) - ewma(cycle) ** 2))
    recent_revenue, recent_cycle = (
        F.avg(F.when(cycle > -LEVEL_CYCLES, value)) for value in (paid, cycle)
    )
    return (
        fill_gaps(history, ["region"], "cycle", cycle, F.lit(0))
        .groupBy("region")
        .agg(
            (recent_revenue - trend * recent_cycle).alias("level"), trend.alias("trend")
        )
    )
