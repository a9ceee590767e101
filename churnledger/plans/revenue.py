"""Jobs that report on paid and recurring revenue."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnledger import rules
from churnledger.functions.numbers import cast_decimals_to_double
from churnledger.operators import restatements, retention, revenue, sketches
from churnledger.sources.store import Store
from churnledger.sources.tables import Tables
from churnledger.sources.workspace import materialize


def mrr_movement(
    spark: SparkSession,
    data_dir: str,
    *,
    window_start: date = rules.WINDOW_START,
    window_end: date = rules.WINDOW_END,
) -> DataFrame:
    """Split each month's change in monthly recurring revenue into new, expansion and churn."""
    tables = Tables.from_folder(spark, data_dir)
    mrr_bridge = retention.compute_mrr_movement(
        tables.subscriptions, tables.upsells, window_start, window_end
    )
    return cast_decimals_to_double(mrr_bridge)


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paid revenue, payers and revenue per payer by month, region and channel.

    Includes subtotal rows.
    """
    tables = Tables.from_folder(spark, data_dir)
    return cast_decimals_to_double(
        revenue.aggregate_by_segment(tables.payments, tables.customers)
    )


def revenue_growth_by_region(
    spark: SparkSession,
    data_dir: str,
    *,
    window_start: date = rules.WINDOW_START,
    window_end: date = rules.WINDOW_END,
) -> DataFrame:
    """Compute month-over-month and year-over-year growth in paid revenue by region."""
    tables = Tables.from_folder(spark, data_dir)
    growth = revenue.compute_growth_by_region(
        tables.payments, tables.customers, window_start, window_end
    )
    return cast_decimals_to_double(growth)


def cohort_revenue_curve(
    spark: SparkSession, data_dir: str, *, window_end: date = rules.WINDOW_END
) -> DataFrame:
    """Compute cumulative paid revenue per customer by signup cohort and channel."""
    tables = Tables.from_folder(spark, data_dir)
    return cast_decimals_to_double(
        revenue.compute_cohort_curve(tables.payments, tables.customers, window_end)
    )


def recognized_revenue(
    spark: SparkSession, data_dir: str, *, service_days: int = rules.CYCLE_DAYS
) -> DataFrame:
    """Compute monthly recognized and deferred revenue, prorating paid charges by service day."""
    payments = Tables.from_folder(spark, data_dir).payments
    return cast_decimals_to_double(
        revenue.compute_recognized_revenue(payments, service_days)
    )


def month_close_completeness(
    spark: SparkSession, data_dir: str, *, waits: Sequence[int] = (0, 3, 7, 14, 30, 60)
) -> DataFrame:
    """Measure monthly revenue completeness after each waiting period for late-arriving payments."""
    payments = Tables.from_folder(spark, data_dir).payments
    return cast_decimals_to_double(restatements.compute_completeness(payments, waits))


def lifetime_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers into deciles by paid revenue and compute each decile's share."""
    tables = Tables.from_folder(spark, data_dir)
    return cast_decimals_to_double(
        revenue.compute_value_deciles(tables.payments, tables.customers)
    )


def approx_paying_customers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct payers by region and period, using only the stored monthly sketches."""
    tables = Tables.from_folder(spark, data_dir)
    store = Store(spark, output_dir)
    store.commit(
        {
            "payer_sketches": sketches.build_payer_sketches(
                tables.payments, tables.customers
            )
        }
    )
    return sketches.estimate_payers_by_period(store.read("payer_sketches"))


def approx_payer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each pair of months, how many customers paid in both."""
    payments = Tables.from_folder(spark, data_dir).payments
    return sketches.estimate_payer_retention(
        materialize(sketches.build_payer_sketches(payments))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of paid amounts to detect price drift and billing errors."""
    return sketches.estimate_amount_quantiles(
        Tables.from_folder(spark, data_dir).payments
    )
