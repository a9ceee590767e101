"""The report pack: the standard reports, saved together with a manifest of control totals."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnledger.functions.numbers import total
from churnledger.operators import reports
from churnledger.operators.series import union_by_name
from churnledger.sources.schemas import CORE_SCHEMAS
from churnledger.sources.store import Store
from churnledger.sources.tables import Tables, load_validated_tables
from churnledger.sources.workspace import run_concurrently


class ReportSpec(NamedTuple):
    """A report's compute function, the column summed for its control total, and its input tables."""

    compute: Callable[[Tables], DataFrame]
    control: str
    reads: Sequence[str]


_SUBSCRIBER_TABLES = ("customers", "subscriptions")
REPORT_SPECS = {
    "table_row_counts": ReportSpec(
        reports.table_row_counts, "rows", tuple(CORE_SCHEMAS)
    ),
    "kpi_snapshot": ReportSpec(reports.kpi_snapshot, "total", tuple(CORE_SCHEMAS)),
    "churn_by_install_delay": ReportSpec(
        reports.churn_by_install_delay, "customers", ("subscriptions", "installations")
    ),
    "churn_by_ticket": ReportSpec(
        reports.churn_by_ticket, "customers", (*_SUBSCRIBER_TABLES, "support_tickets")
    ),
    "churn_by_upsell": ReportSpec(
        reports.churn_by_upsell, "customers", (*_SUBSCRIBER_TABLES, "upsells")
    ),
    "monthly_revenue": ReportSpec(
        reports.monthly_revenue, "monthly_revenue", ("payments",)
    ),
    "top_lifetime_value": ReportSpec(
        reports.top_lifetime_value, "lifetime_value", ("payments",)
    ),
    "churn_driver_matrix": ReportSpec(
        reports.churn_driver_matrix,
        "customers",
        (*_SUBSCRIBER_TABLES, "installations", "support_tickets", "upsells"),
    ),
}

# Key columns that identify a report row. All other columns are measures.
ROW_KEYS = (
    "table_name",
    "delay_group",
    "has_ticket",
    "has_upsell",
    "delay_bucket",
    "month",
    "customer_id",
)

REQUIRED_COLUMNS = {
    "customers": ["customer_id"],
    "subscriptions": ["customer_id", "cancellation_date"],
    "installations": ["customer_id", "installation_delay_days"],
    "support_tickets": ["customer_id"],
    "upsells": ["customer_id"],
    "payments": ["customer_id", "payment_date", "amount"],
}


def unpivot_report(name: str, report: DataFrame) -> DataFrame:
    """Unpivot a standard report to long format: report_name, row_key, measure and value."""
    keys = [column for column in report.columns if column in ROW_KEYS]
    measures = [column for column in report.columns if column not in ROW_KEYS]
    keyed = report.select(
        F.lit(name).alias("report_name"),
        (F.concat_ws("|", *keys) if keys else F.lit("all")).alias("row_key"),
        *[F.col(measure).cast("double") for measure in measures],
    )
    return keyed.unpivot(["report_name", "row_key"], measures, "measure", "value")


def run_report_pack(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    names: Sequence[str] = tuple(REPORT_SPECS),
) -> DataFrame:
    """Run and save all or some of the eight standard reports, and return their manifest.

    Each report is a store at `edition-<n>/<name>`. The manifest is written last and commits the
    edition. Until then a rerun computes only missing reports; afterwards it starts a new edition.
    """
    if not names or not set(names) <= set(REPORT_SPECS):
        raise ValueError(f"choose one or more of: {', '.join(REPORT_SPECS)}")
    specs = {name: REPORT_SPECS[name] for name in names}
    required_columns = {
        table: REQUIRED_COLUMNS[table]
        for spec in specs.values()
        for table in spec.reads
    }
    tables = load_validated_tables(spark, data_dir, required_columns)
    store = Store(spark, output_dir)
    edition = f"edition-{store.version + 1}"

    def save_report(name: str, spec: ReportSpec) -> DataFrame:
        report_store = Store(spark, f"{store.root}/{edition}/{name}")
        if "report" not in report_store:
            report_store.commit({"report": spec.compute(tables)})
        return report_store.read("report").agg(
            F.lit(name).alias("report_name"),
            F.count("*").alias("row_count"),
            total(spec.control).cast("double").alias("control_total"),
        )

    store.commit(
        {"manifest": union_by_name(run_concurrently(save_report, specs).values())},
        edition=edition,
    )
    return store.read("manifest")
