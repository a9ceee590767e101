"""Jobs for the four analytical views."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.numbers import cast_decimals_to_double, total
from churnledger.operators import audit, stored_views, views
from churnledger.operators.series import union_by_name
from churnledger.sources.catalog import CORE_DATABASE, is_published, publish
from churnledger.sources.csv_files import export_csv
from churnledger.sources.store import Store
from churnledger.sources.tables import Tables, load_validated_core_tables
from churnledger.sources.workspace import resolve_output_folder


def customer_base(
    spark: SparkSession, data_dir: str, *, as_of: date = rules.WINDOW_END
) -> DataFrame:
    """Return one row per customer: profile, subscription, installation, recent tickets and flags."""
    return cast_decimals_to_double(
        views.customer_base(Tables.from_folder(spark, data_dir), as_of)
    )


def payments_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with its customer's profile and the subscription's stored state."""
    return cast_decimals_to_double(
        views.payments_enriched(Tables.from_folder(spark, data_dir))
    )


def churn_drivers(
    spark: SparkSession, data_dir: str, *, as_of: date = rules.WINDOW_END
) -> DataFrame:
    """Return nine features and the churn label for each customer."""
    return cast_decimals_to_double(
        views.churn_drivers(Tables.from_folder(spark, data_dir), as_of)
    )


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paid revenue, payments and cancellations by month."""
    return cast_decimals_to_double(
        views.monthly_kpis(Tables.from_folder(spark, data_dir))
    )


def run_sql(
    statement: str, spark: SparkSession, data_dir: str, as_of: date | None
) -> DataFrame:
    """Run a Spark SQL statement with the six core tables and four views registered by name.

    `data_dir` is an input directory, or the output directory of a job that published the tables.
    """
    store = Store(spark, data_dir)
    tables = (
        Tables(store.read)
        if is_published(store)
        else Tables.from_folder(spark, data_dir)
    )
    for name, df in tables.core().items():
        df.createOrReplaceTempView(name)
    views.register_views(tables, as_of)
    return spark.sql(statement)


def export_views(
    tables: Tables, folder: str, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Register the views, export them as CSV and read them back. `as_of` defaults to today."""
    registered_views = views.register_views(tables, as_of)
    return export_csv(
        views.build_bucketed_views(tables, as_of) or registered_views, folder
    )


def create_and_export_views(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Register the four views for SQL and export each as CSV for dashboards.

    Returns row, column and churn counts read from the exported files. `as_of` defaults to today.
    """
    tables = Tables.from_folder(spark, data_dir)
    exports = export_views(tables, resolve_output_folder(spark, output_dir), as_of)
    return union_by_name(
        df.agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            total(_churn_column(df)).alias("churned"),
        )
        for name, df in exports.items()
    )


def export_closing_views(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Register and export the four views as of the last day of the reporting period."""
    return create_and_export_views(
        spark, data_dir, output_dir=output_dir, as_of=rules.WINDOW_END
    )


def publish_database_views(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str = CORE_DATABASE,
    as_of: date | None = None,
) -> DataFrame:
    """Publish the six core tables and create the four persistent views in the same database.

    Without `as_of`, the views use the current date at query time. Returns their data
    dictionary, read from a new session that shares the catalog.
    """
    publish(
        Store(spark, output_dir), load_validated_core_tables(spark, data_dir), database
    )
    stored_views.create_views(spark, database, as_of)
    new_session = spark.newSession()
    data_dictionary = union_by_name(
        audit.data_dictionary(new_session.table(f"{database}.{name}"), name)
        for name in stored_views.VIEW_DEFINITIONS
    )
    return spark.createDataFrame(data_dictionary.toArrow())


def publish_closing_views(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str = CORE_DATABASE,
) -> DataFrame:
    """Publish the tables, with the views as of the last day of the reporting period."""
    options = {
        "output_dir": output_dir,
        "database": database,
        "as_of": rules.WINDOW_END,
    }
    return publish_database_views(spark, data_dir, **options)


def _churn_column(view: DataFrame) -> str:
    return "is_churned" if "is_churned" in view.columns else "churned_customers"
