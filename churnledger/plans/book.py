"""End-to-end jobs that price, bill, publish and report on the customer book from raw orders."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.numbers import MONEY_TOTAL, cast_decimals_to_double, flag
from churnledger.functions.terms import (
    last_billable_date,
    count_charges_through,
    all_not_null,
    is_churned,
)
from churnledger.operators import billing, cancellations, installations, orders
from churnledger.operators.customers import with_addon_fees
from churnledger.operators.pricing import PriceList, price_subscriptions, price_upsells
from churnledger.operators.series import combine_metrics, union_by_name
from churnledger.operators.skew import left_join, lookup
from churnledger.operators.stored_views import create_views
from churnledger.plans.report_pack import REPORT_SPECS, unpivot_report
from churnledger.sources.catalog import publish
from churnledger.sources.csv_files import export_csv
from churnledger.sources.schemas import CORE_SCHEMAS
from churnledger.sources.store import Store
from churnledger.sources.tables import Tables
from churnledger.sources.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

BOOK_TABLES = ("customers", "subscriptions", "installations", "upsells", "charges")


def build_book_from_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str = "subscription_book",
    window_end: date = rules.WINDOW_END,
) -> DataFrame:
    """Build a billed customer book from signups, add-on orders and cancellation requests.

    Overwrites five tables and a one-row summary in `database`, and exports the tables as CSV.
    All IDs are deterministic, so the job is idempotent. Returns each customer's fees, dates and
    billed total, read from the published tables.
    """
    store = Store(spark, output_dir)
    staged_tables = _write_book_tables(
        Tables.from_folder(spark, data_dir), store, window_end
    )
    staged_tables["charges"] = store.stage(
        "charges", billing.build_ledger(Tables.of(**staged_tables), window_end)
    )
    output_tables = {
        **staged_tables,
        "summary": _summarize_book(Tables.of(**staged_tables)),
    }
    writers = {
        "catalog": partial(publish, store, output_tables, database),
        "files": partial(export_csv, staged_tables, store.root, byte_order_mark=True),
    }
    book = run_concurrently(lambda _, write: write(), writers)["catalog"]
    log.info("built %s: %s", database, book["summary"].first().asDict())
    return cast_decimals_to_double(_summarize_by_customer(book, window_end))


def build_and_report_book(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str = "reported_book",
    window_end: date = rules.WINDOW_END,
) -> DataFrame:
    """Build the book from orders, publish its tables and views, and run the standard reports.

    The book consists of the six core tables, with one payment row per charge due. No data is
    synthesized: the tickets table is empty, and fields missing from the orders are null. The
    tables are also exported as CSV, so `output_dir` can be any other job's `data_dir`. Each
    report is saved under its name, and the metrics from all reports are returned.
    """
    store = Store(spark, output_dir)
    staged_tables = _write_book_tables(
        Tables.from_folder(spark, data_dir), store, window_end
    )
    charges = billing.build_ledger(Tables.of(**staged_tables), window_end)
    core_tables = {
        **staged_tables,
        "support_tickets": spark.range(0).to(CORE_SCHEMAS["support_tickets"]),
        "payments": charges.to(CORE_SCHEMAS["payments"]),
    }
    book = publish(store, core_tables, database)
    create_views(spark, database, window_end)
    export_csv(book.core(), store.root, byte_order_mark=True)
    store.commit({name: report.compute(book) for name, report in REPORT_SPECS.items()})
    return union_by_name(
        unpivot_report(name, store.read(name)) for name in REPORT_SPECS
    )


def _write_book_tables(
    feeds: Tables, store: Store, window_end: date
) -> dict[str, DataFrame]:
    """Stage the four tables derived directly from orders, conformed to their declared schemas."""
    tables = _build_tables_from_orders(feeds, window_end)
    return run_concurrently(
        store.stage, {name: df.to(CORE_SCHEMAS[name]) for name, df in tables.items()}
    )


def _build_tables_from_orders(feeds: Tables, window_end: date) -> dict[str, DataFrame]:
    prices = PriceList(feeds.price_rules)
    signups = materialize(price_subscriptions(feeds.signups.distinct(), prices))
    new_subscriptions = orders.create_subscriptions(signups)
    subscriptions = cancellations.apply_requests(
        new_subscriptions, signups, feeds.cancellation_requests, window_end
    )
    valid_addon_orders = (
        lookup(feeds.addon_orders, new_subscriptions, on=["customer_id"])
        .transform(price_upsells, prices)
        .where(all_not_null("subscription_id", "upsell_monthly_fee"))
        .select(*feeds.addon_orders.columns, "upsell_monthly_fee")
        .distinct()
    )
    install_schedule = installations.schedule_installations(signups)
    return {
        "customers": signups,
        "subscriptions": subscriptions,
        "installations": install_schedule.select(
            F.col("customer_id").alias("installation_id"), "*"
        ),
        "upsells": orders.to_upsells(materialize(valid_addon_orders)),
    }


def _summarize_book(book: Tables) -> DataFrame:
    extra_aggs = {
        "subscriptions": [F.avg(flag(is_churned())).alias("churn_rate")],
        "installations": [F.avg("installation_delay_days").alias("avg_delay_days")],
        "upsells": [F.count_distinct("customer_id").alias("upsell_adopters")],
    }
    metrics = combine_metrics(
        book[name].agg(F.count("*").alias(name), *extra_aggs.get(name, []))
        for name in BOOK_TABLES
    )
    adoption_rate = F.try_divide("upsell_adopters", "customers").alias(
        "upsell_adopters"
    )
    return metrics.select(*BOOK_TABLES, "churn_rate", "avg_delay_days", adoption_rate)


def _summarize_by_customer(book: Tables, window_end: date) -> DataFrame:
    """Return each customer's fees, dates, charge count and billed total.

    A customer's charges are all equal, so the total is computed without scanning the ledger.
    """
    charge_count = count_charges_through(
        last_billable_date(window_end), rules.CYCLE_DAYS
    ).cast("long")
    joined_df = left_join(book.subscriptions, book.installations, on=["customer_id"])
    return with_addon_fees(joined_df, book.upsells).select(
        "customer_id",
        "monthly_fee",
        "upsell_fee",
        "completed_date",
        "cancellation_date",
        charge_count.alias("charges"),
        (
            charge_count
            * (F.col("monthly_fee") + F.col("upsell_fee")).cast(MONEY_TOTAL)
        ).alias("billed"),
    )
