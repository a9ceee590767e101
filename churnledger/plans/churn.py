"""Jobs that measure retention and analyze churn drivers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from churnledger import rules
from churnledger.functions.dates import month_ends
from churnledger.functions.numbers import cast_decimals_to_double
from churnledger.operators import amendments, churn, retention
from churnledger.sources.partitions import replace_partitions
from churnledger.sources.tables import Tables
from churnledger.sources.workspace import resolve_output_folder

# The last month whose 30-day label horizon falls within the observation window.
LAST_LABELLED_MONTH = rules.WINDOW_END.replace(day=1) - timedelta(days=1)


def active_subscribers_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    window_start: date = rules.WINDOW_START,
    window_end: date = rules.WINDOW_END,
) -> DataFrame:
    """Count starts, cancellations and active subscriptions for every day and region."""
    tables = Tables.from_folder(spark, data_dir)
    return retention.count_daily_active(
        tables.subscriptions, tables.customers, window_start, window_end
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, *, window_end: date = rules.WINDOW_END
) -> DataFrame:
    """Compute the retention triangle: monthly retention for each start-month cohort."""
    tables = Tables.from_folder(spark, data_dir)
    return retention.compute_cohort_retention(tables.subscriptions, window_end)


def survival_by_install_delay(
    spark: SparkSession, data_dir: str, *, window_end: date = rules.WINDOW_END
) -> DataFrame:
    """Estimate survival curves by installation delay, so recent subscriptions do not mask churn."""
    tables = Tables.from_folder(spark, data_dir)
    return retention.estimate_survival_curves(
        tables.subscriptions, tables.installations, window_end
    )


def churn_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn and lost fees over a cube of region, age, channel and contract length."""
    return cast_decimals_to_double(
        churn.build_segment_cube(Tables.from_folder(spark, data_dir))
    )


def churn_driver_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which customer attributes are associated with churn, and how strongly."""
    return churn.compute_driver_strength(Tables.from_folder(spark, data_dir))


def churn_segment_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_customers: int = 20,
    min_share: float = 0.01,
    min_lift: float = 1.5,
) -> DataFrame:
    """Mine all attribute combinations for segments that meet the size and churn lift thresholds."""
    tables = Tables.from_folder(spark, data_dir)
    return churn.mine_segment_rules(tables, min_customers, min_share, min_lift)


def upsell_effect_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the difference in churn between add-on buyers and comparable non-buyers."""
    return churn.estimate_upsell_effect(Tables.from_folder(spark, data_dir))


def churn_after_fee_change(
    spark: SparkSession,
    data_dir: str,
    *,
    window_end: date = rules.WINDOW_END,
    days: int = 90,
) -> DataFrame:
    """Compare churn after fee increases with churn after other amendments."""
    tables = Tables.from_folder(spark, data_dir)
    changes = tables.subscription_changes
    return amendments.compute_churn_after_fee_change(
        changes, tables.subscriptions, window_end, days
    )


def monthly_churn_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_month: date = rules.WINDOW_START,
    last_month: date = LAST_LABELLED_MONTH,
) -> DataFrame:
    """Write point-in-time churn features and outcome labels for each month end.

    Overwrites only the partitions from `first_month` through `last_month`; each bound can be any
    date in its month. Returns the full stored table.
    """
    tables = Tables.from_folder(spark, data_dir)
    snapshots = churn.build_month_end_snapshots(tables, first_month, last_month)
    path = f"{resolve_output_folder(spark, output_dir)}/snapshots"
    return replace_partitions(
        snapshots, path, "snapshot_date", month_ends(first_month, last_month)
    )
