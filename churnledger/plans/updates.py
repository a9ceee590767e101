"""Jobs that update stored tables from feeds with late, duplicate or out-of-order records."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnledger.functions.numbers import cast_decimals_to_double
from churnledger.operators import amendments, branch_files, restatements
from churnledger.operators.series import union_by_name
from churnledger.sources.schemas import BRANCH_FILE_SCHEMAS, CORE_SCHEMAS
from churnledger.sources.store import Store, Upsert
from churnledger.sources.tables import Tables
from churnledger.sources.workspace import materialize


def merge_subscription_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert amendments and deletions into the stored subscriptions and return non-deleted rows.

    The feed can be merged in any number of batches and in any order with the same result.
    """
    tables = Tables.from_folder(spark, data_dir)
    store = Store(spark, output_dir)
    store.seed(
        subscriptions=Upsert(
            amendments.to_baseline_changes(tables.subscriptions), ["subscription_id"]
        )
    )
    changes = tables.subscription_changes
    newer_changes = amendments.get_newer_changes(
        changes, store.read("subscriptions", near=changes)
    )
    store.commit(
        {"subscriptions": Upsert(newer_changes.drop("replaces"), ["subscription_id"])}
    )

    non_deleted = store.read("subscriptions").where(~F.col("is_delete"))
    last_change_id = F.col("change_id").alias("last_change_id")
    return cast_decimals_to_double(
        non_deleted.select(*CORE_SCHEMAS["subscriptions"].names, last_change_id)
    )


def subscription_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store the change feed as SCD Type 2 history for point-in-time lookups of fee and status."""
    tables = Tables.from_folder(spark, data_dir)
    store = Store(spark, output_dir)
    store.commit({"history": amendments.build_history(tables.subscription_changes)})
    return cast_decimals_to_double(store.read("history"))


def merge_payment_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected payments from branch files into the stored payments table."""
    tables = Tables.from_folder(spark, data_dir)
    store = Store(spark, output_dir)
    store.seed(
        payments=Upsert(branch_files.to_payment_ledger(tables.payments), ["payment_id"])
    )
    validated = materialize(branch_files.validate_payment_lines(tables.csv_lines))
    existing = store.read(
        "payments", near=branch_files.parse_records(validated, "payments")
    )
    corrections = branch_files.get_payment_corrections(validated, existing)
    store.commit(
        {
            "payments": Upsert(corrections, ["payment_id"]),
            "quarantine": Upsert(
                branch_files.get_rejected_lines(validated), ["line_id"]
            ),
        }
    )
    merged = store.read("payments").select(
        *BRANCH_FILE_SCHEMAS["payments"].names, "action"
    )
    return cast_decimals_to_double(merged)


def refresh_monthly_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Incrementally load payments into the stored monthly KPIs and return the change log.

    Each calendar month of booked_at is one batch, and late payments restate earlier months. The
    last loaded month may have been incomplete, so each run reprocesses that batch and replaces
    its results. With `through`, loading stops at the end of that date's month.
    """
    pending = Tables.from_folder(spark, data_dir).payments
    store = Store(spark, output_dir)
    loaded_months = store.progress.get("loaded_months", [])
    if loaded_months:
        reload_from = date.fromisoformat(f"{loaded_months[-1]}-01")
        pending = pending.where(F.col("booked_at") >= _month_start(reload_from))
    if through:
        pending = pending.where(
            F.col("booked_at") < _month_start(through, months_later=1)
        )

    batches = materialize(restatements.compute_batch_totals(pending))
    batch_months = sorted(
        row.load_month for row in batches.select("load_month").distinct().collect()
    )
    if batch_months or "change_log" not in store:
        prior_logs = []
        if loaded_months:
            prior_logs = [
                store.read("change_log").where(F.col("load_month") < batch_months[0])
            ]
        prior_metrics = restatements.get_latest_metrics(
            union_by_name([batches.limit(0), *prior_logs])
        )
        new_log = restatements.change_log(batches, prior_metrics)
        changes = {
            "monthly_kpis": Upsert(
                restatements.get_latest_metrics(new_log), ["year_month"]
            ),
            "change_log": union_by_name([new_log, *prior_logs]),
        }
        store.commit(changes, loaded_months=sorted({*loaded_months, *batch_months}))
    return cast_decimals_to_double(store.read("change_log"))


def _month_start(day: date, months_later: int = 0) -> Column:
    return F.add_months(F.lit(day.replace(day=1)), months_later).cast("timestamp_ntz")
