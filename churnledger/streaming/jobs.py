"""Streaming jobs. Each processes all available data, stops, and returns its output table.

Rerun a job with the same `output_dir` to resume after an interruption or to ingest new files. To
run one continuously, start its `Updater` on a `feeds.read_file_stream` instead. The files in `sql/`
define each final table as an equivalent batch query in DuckDB SQL.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnledger.functions.numbers import cast_decimals_to_double
from churnledger.functions.scores import DEFAULT_SCORECARD, Scorecard
from churnledger.operators.series import union_by_name
from churnledger.sources.store import Store
from churnledger.sources.tables import Tables
from churnledger.streaming import payments, subscriptions, tickets
from churnledger.streaming.feeds import table_stream

BATCHES = 3


def stream_payment_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Ingest valid payments into the ledger exactly once, and quarantine invalid ones."""
    store, read_stream = _open(spark, data_dir, output_dir, batches)
    payments.build_ledger_updater(read_stream("payments")).catch_up(store)
    ingested = union_by_name([store.read("ledger"), store.read("quarantine")])
    outcome = F.coalesce("reason", F.lit("accepted")).alias("outcome")
    return cast_decimals_to_double(ingested.select(*payments.PAYMENT_COLUMNS, outcome))


def stream_regional_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain monthly paid revenue and payment counts per region."""
    store, read_stream = _open(spark, data_dir, output_dir, batches)
    customers = Tables.from_folder(spark, data_dir).customers
    payments.build_regional_kpis_updater(read_stream("payments"), customers).catch_up(
        store
    )
    return cast_decimals_to_double(store.read("regional_kpis"))


def stream_failure_rate_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Monitor the payment failure rate in sliding windows, and flag billing outages."""
    store, read_stream = _open(spark, data_dir, output_dir, batches)
    payments.build_failure_windows_updater(read_stream("payments")).catch_up(store)
    return store.read("windows")


def stream_dunning_state(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain each account's paid total and unresolved payment failures, for payment reminders."""
    store, read_stream = _open(spark, data_dir, output_dir, batches)
    payments.build_dunning_updater(read_stream("payments")).catch_up(store)
    last_paid = F.col("last_paid.payment_date").alias("last_paid_date")
    columns = ["customer_id", "paid_total", last_paid, "open_failures", "stage"]
    return cast_decimals_to_double(store.read("accounts").select(*columns))


def stream_ticket_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Sessionize each customer's tickets into episodes, split at gaps of more than a week."""
    store, read_stream = _open(spark, data_dir, output_dir, batches)
    tickets.build_episodes_updater(read_stream("support_tickets")).catch_up(store)
    return store.read("episodes")


def stream_billing_complaints(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Join billing tickets to the customer's recent failed payments as both streams arrive."""
    store, read_stream = _open(spark, data_dir, output_dir, batches)
    tickets.build_billing_complaints_updater(
        read_stream("support_tickets"), read_stream("payments")
    ).catch_up(store)
    columns = [
        *tickets.TICKET_COLUMNS,
        "failed_payments",
        "failed_amount",
        "last_failed_date",
    ]
    return cast_decimals_to_double(store.read("links").select(*columns))


def stream_churn_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = BATCHES,
    card: Scorecard = DEFAULT_SCORECARD,
    threshold: float = 0.3,
) -> DataFrame:
    """Rescore new customers as their early tickets arrive, and alert on high churn risk."""
    store, read_stream = _open(spark, data_dir, output_dir, batches)
    tables = Tables.from_folder(spark, data_dir)
    tickets.build_risk_alerts_updater(
        read_stream("support_tickets"), tables, card, threshold
    ).catch_up(store)
    return cast_decimals_to_double(store.read("alerts"))


def stream_subscription_book(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain subscription counts and recurring fees by region and status."""
    store, read_stream = _open(spark, data_dir, output_dir, batches)
    tables = Tables.from_folder(spark, data_dir)
    subscriptions.initialize_subscription_tables(
        store, tables.subscriptions, tables.customers
    )
    subscriptions.build_subscriptions_updater(
        read_stream("subscription_changes"), tables.customers
    ).catch_up(store)
    return cast_decimals_to_double(store.read("totals"))


def _open(
    spark: SparkSession, data_dir: str, output_dir: str | None, batches: int
) -> tuple[Store, Callable[[str], DataFrame]]:
    store = Store(spark, output_dir)
    return store, partial(table_stream, store, data_dir, batches=batches)
