"""Jobs for the standard management reports."""

from pyspark.sql import DataFrame, SparkSession

from churnledger.functions.numbers import cast_decimals_to_double
from churnledger.operators import reports
from churnledger.sources.tables import Tables


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each core table as a sanity check before analysis."""
    return reports.table_row_counts(Tables.from_folder(spark, data_dir))


def kpi_snapshot(
    spark: SparkSession, data_dir: str, *, paid_only: bool = False
) -> DataFrame:
    """Return one row of KPIs: customers, churn, delay, ticket and add-on rates, and revenue."""
    tables = Tables.from_folder(spark, data_dir)
    return cast_decimals_to_double(reports.kpi_snapshot(tables, paid_only))


def churn_by_install_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn across installation delay groups."""
    return cast_decimals_to_double(
        reports.churn_by_install_delay(Tables.from_folder(spark, data_dir))
    )


def churn_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn for customers with and without support tickets."""
    return cast_decimals_to_double(
        reports.churn_by_ticket(Tables.from_folder(spark, data_dir))
    )


def churn_by_upsell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn for customers with and without add-ons."""
    return cast_decimals_to_double(
        reports.churn_by_upsell(Tables.from_folder(spark, data_dir))
    )


def churn_driver_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn for each combination of tickets, add-ons and installation delay."""
    return cast_decimals_to_double(
        reports.churn_driver_matrix(Tables.from_folder(spark, data_dir))
    )


def monthly_revenue(
    spark: SparkSession, data_dir: str, *, paid_only: bool = False
) -> DataFrame:
    """Aggregate billed revenue and billed customers by month."""
    tables = Tables.from_folder(spark, data_dir)
    return cast_decimals_to_double(reports.monthly_revenue(tables, paid_only))


def top_lifetime_value(
    spark: SparkSession, data_dir: str, *, limit: int = 20, paid_only: bool = False
) -> DataFrame:
    """Return the customers with the highest total charges to date."""
    tables = Tables.from_folder(spark, data_dir)
    return cast_decimals_to_double(reports.top_lifetime_value(tables, limit, paid_only))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and four key metrics in one row, as a post-load health check."""
    return reports.summarize_dataset(Tables.from_folder(spark, data_dir))
