"""Jobs that publish a new version (edition) of the customer book and diff two versions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.numbers import cast_decimals_to_double, null_to_zero
from churnledger.functions.terms import is_paid
from churnledger.operators import editions
from churnledger.operators.book_update import BookUpdate
from churnledger.operators.branch_files import validate_payment_lines
from churnledger.operators.customers import add_presence_flag
from churnledger.operators.pricing import PriceList
from churnledger.operators.series import create_literal_df, union_by_name
from churnledger.operators.skew import left_join, deduplicate_and_materialize
from churnledger.operators.stored_views import create_views
from churnledger.sources.catalog import (
    is_published,
    register_tables,
    validate_identifier,
)
from churnledger.sources.schemas import BRANCH_FILE_SCHEMAS, CORE_SCHEMAS, FEED_SCHEMAS
from churnledger.sources.store import Append, Store
from churnledger.sources.tables import Tables, load_validated_core_tables
from churnledger.sources.workspace import run_concurrently, materialize

_ROW_FEEDS = (
    "signups",
    "addon_orders",
    "cancellation_requests",
    "subscription_changes",
)


def update_book_from_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str = "updated_book",
    window_end: date = rules.WINDOW_END,
) -> DataFrame:
    """Apply all five feeds to the stored book and publish the result as a single new version.

    The first update starts from the tables published in `output_dir`, falling back to the core
    tables, and deduplicates them. Each feed row is processed once, so reruns are idempotent and a
    corrected row is treated as new. Rejected rows are appended to `quarantine`, and each table's
    before and after counts to `row_counts`. Returns each customer's fees, dates and totals from
    the published tables.
    """
    validate_identifier(database)
    source = Tables.from_folder(spark, data_dir)
    store = Store(spark, output_dir)
    old_tables, last_changes = _load_initial_book(store, data_dir)

    feeds = {name: source[name] for name in _ROW_FEEDS}
    feeds["csv_lines"] = validate_payment_lines(source.csv_lines)
    unprocessed = run_concurrently(
        lambda feed, df: materialize(_get_unprocessed_rows(store, feed, df)), feeds
    )
    update = BookUpdate(old_tables, last_changes)
    prices = PriceList(source.price_rules)
    update.onboard(unprocessed["signups"], prices)
    update.book_addons(unprocessed["addon_orders"], prices)
    update.cancel(unprocessed["cancellation_requests"], window_end)
    update.amend(unprocessed["subscription_changes"])
    update.correct_payments(unprocessed["csv_lines"])

    unchanged = {
        name
        for name in CORE_SCHEMAS
        if "last_changes" in store and update.tables[name] is old_tables[name]
    }
    new_tables = run_concurrently(
        store.stage,
        {name: update.tables[name] for name in CORE_SCHEMAS.keys() - unchanged},
    )
    row_counts = run_concurrently(
        lambda name, df: (old_tables[name].count(), df.count()), old_tables | new_tables
    )
    row_counts_df = create_literal_df(
        spark,
        [(store.version + 1, name, *counts) for name, counts in row_counts.items()],
        "edition int, table_name string, rows_before long, rows_after long",
    )
    processed_keys = union_by_name(
        df.select(F.col("seen.*")) for df in unprocessed.values()
    )
    audit_tables = {
        "quarantine": update.refusals(),
        "row_counts": row_counts_df,
        "seen_rows": processed_keys,
    }
    appends = {name: Append(df) for name, df in audit_tables.items()}
    store.commit(
        {**new_tables, **appends, "last_changes": update.last_changes},
        published=list(CORE_SCHEMAS),
    )

    book = register_tables(store, CORE_SCHEMAS, database)
    create_views(spark, database, window_end)
    return cast_decimals_to_double(_summarize_by_customer(book, source.customers))


def diff_book_editions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    new_dir: str | None = None,
) -> DataFrame:
    """List every record that differs between two versions of the book, and its changed columns.

    The old version is read from `data_dir`, and the new one from the data files or published
    tables in `new_dir`. Without `new_dir`, the new version is derived by applying the amendments
    and payment files to subscriptions and payments, excluding booked_at. The differing rows are
    saved in full as `<table>_removed` and `<table>_added`.
    """
    if new_dir:
        old_tables, new_tables = (
            _load_edition(spark, path) for path in (data_dir, new_dir)
        )
    else:
        old_tables, new_tables = _build_pre_and_post_merge_editions(
            Tables.from_folder(spark, data_dir)
        )
    diffs = run_concurrently(
        lambda name, df: materialize(editions.difference(old_tables[name], df)),
        new_tables,
    )
    Store(spark, output_dir).commit(
        {f"{name}_removed": editions.get_removed_rows(df) for name, df in diffs.items()}
        | {f"{name}_added": editions.get_added_rows(df) for name, df in diffs.items()}
    )
    return union_by_name(
        editions.get_changed_records(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in diffs.items()
    )


def _load_initial_book(
    store: Store, data_dir: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load the deduplicated core tables and each subscription's latest amendment."""
    spark = store.spark
    stored_tables = Tables(store.read)
    if "last_changes" in store:
        return stored_tables.core(), stored_tables["last_changes"]
    core_tables = (
        stored_tables.core()
        if is_published(store)
        else load_validated_core_tables(spark, data_dir)
    )
    deduplicated = run_concurrently(
        lambda name, df: deduplicate_and_materialize(df.to(CORE_SCHEMAS[name])),
        core_tables,
    )
    return deduplicated, spark.range(0).to(FEED_SCHEMAS["subscription_changes"])


def _get_unprocessed_rows(store: Store, feed: str, df: DataFrame) -> DataFrame:
    """Return a feed's distinct unprocessed rows, each with its idempotency key for `seen_rows`."""
    columns = FEED_SCHEMAS[feed].names
    idempotency_key = F.struct(
        F.lit(feed).alias("feed"),
        F.col(columns[0]).alias("record_id"),
        F.xxhash64(F.to_json(F.struct(*columns))).alias("digest"),
    )
    keyed_df = df.distinct().withColumn("seen", idempotency_key)
    if "seen_rows" not in store:
        return keyed_df
    processed_keys = store.read("seen_rows").where(F.col("feed") == feed)
    return keyed_df.join(
        processed_keys.select(F.struct("*").alias("seen")), "seen", "left_anti"
    )


def _summarize_by_customer(book: Tables, source_customers: DataFrame) -> DataFrame:
    paid_amount = F.when(is_paid(), F.col("amount"))
    aggs_by_table = {
        "subscriptions": {
            "monthly_fee": F.sum("monthly_fee"),
            "ends": F.min("cancellation_date"),
        },
        "support_tickets": {"tickets": F.count("*")},
        "payments": {"payments": F.count("*"), "revenue_paid": F.sum(paid_amount)},
        "upsells": {"upsell_fee": F.sum("upsell_monthly_fee")},
    }
    aggregated_dfs = (
        book[table]
        .groupBy("customer_id")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        for table, aggs in aggs_by_table.items()
    )
    customers = add_presence_flag(book.customers, source_customers, "was_given")
    return left_join(
        customers, book.installations, *aggregated_dfs, on=["customer_id"]
    ).select(
        "customer_id",
        (F.col("was_given") == 0).alias("is_new"),
        "monthly_fee",
        F.col("ends").alias("cancellation_date"),
        "completed_date",
        *(
            null_to_zero(name).alias(name)
            for name in ("tickets", "payments", "upsell_fee", "revenue_paid")
        ),
    )


def _load_edition(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    store = Store(spark, path)
    if is_published(store):
        return {name: store.read(name) for name in CORE_SCHEMAS}
    return Tables.from_folder(spark, path, declared=False).core()


def _build_pre_and_post_merge_editions(
    source: Tables,
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    old_tables = {"subscriptions": source.subscriptions, "payments": source.payments}
    deduplicated_payments = deduplicate_and_materialize(
        source.payments.to(CORE_SCHEMAS["payments"])
    )
    update = BookUpdate(
        old_tables | {"payments": deduplicated_payments},
        source.subscription_changes.limit(0),
    )
    update.amend(source.subscription_changes)
    update.correct_payments(materialize(validate_payment_lines(source.csv_lines)))
    return tuple(
        {
            name: df.select(*BRANCH_FILE_SCHEMAS[name].names)
            for name, df in tables.items()
        }
        for tables in (old_tables, update.tables)
    )
