"""Jobs that price orders and load them into stored copies of the core tables.

Each stored table is seeded from its input table on the first run and updated by later runs
with the same `output_dir`. Rejected orders are written to `quarantine` with a rejection reason.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.numbers import cast_decimals_to_double
from churnledger.operators import cancellations, orders, pricing
from churnledger.operators.pricing import PriceList
from churnledger.operators.series import union_by_name
from churnledger.sources.store import Append, Store
from churnledger.sources.tables import Tables
from churnledger.sources.workspace import materialize


def price_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signup's monthly fee from its base fee, region and channel."""
    quotes = _price_signups(Tables.from_folder(spark, data_dir))
    columns = [
        "customer_id",
        "region",
        "acquisition_channel",
        "base_fee",
        "monthly_fee",
    ]
    return cast_decimals_to_double(quotes.select(*columns))


def open_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a subscription for each signup, without validating or persisting it."""
    quotes = _price_signups(Tables.from_folder(spark, data_dir))
    return cast_decimals_to_double(orders.create_subscriptions(quotes))


def price_upsells(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Look up each add-on order's monthly fee in the price list."""
    tables = Tables.from_folder(spark, data_dir)
    return cast_decimals_to_double(_price_orders(tables, strict).distinct())


def unpriced_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels missing from the price list, each with a suggested correction."""
    tables = Tables.from_folder(spark, data_dir)
    prices = PriceList(tables.price_rules)
    return union_by_name(
        pricing.find_unlisted_labels(df, column, kind, prices).select(
            F.lit(kind).alias("kind"), "*"
        )
        for df, column, kind in (
            (tables.signups, "region", "region"),
            (tables.signups, "acquisition_channel", "channel"),
            (tables.addon_orders, "upsell_type", "addon"),
        )
    )


def onboard_signups(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Price new signups and append the valid ones to the stored customers and subscriptions."""
    tables = Tables.from_folder(spark, data_dir)
    store = Store(spark, output_dir)
    store.seed(customers=tables.customers, subscriptions=tables.subscriptions)
    customers = store.read("customers")
    subscriptions = store.read("subscriptions")
    validated = materialize(
        orders.validate_signups(_price_signups(tables), customers, subscriptions)
    )

    accepted = validated.where(F.col("outcome") == "opened")
    skipped = validated.where(F.col("outcome") != "opened")
    rejected = skipped.where(F.col("outcome") != "exists")
    new_subscriptions = orders.create_subscriptions(accepted)
    store.commit(
        {
            "customers": Append(accepted.select(*customers.columns)),
            "subscriptions": Append(new_subscriptions),
            "quarantine": _merge_quarantine(store, validated, rejected, "customer_id"),
        }
    )
    outcomes = union_by_name(
        [new_subscriptions.withColumn("outcome", F.lit("opened")), skipped]
    )
    columns = [
        "customer_id",
        "outcome",
        "monthly_fee",
        "subscription_id",
        "start_date",
        "status",
    ]
    return cast_decimals_to_double(outcomes.select(*columns))


def book_addon_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Price add-on orders and append the valid ones to upsells, one per customer and add-on.

    If `strict`, an add-on missing from the price list fails the job before anything is written.
    """
    tables = Tables.from_folder(spark, data_dir)
    store = Store(spark, output_dir)
    priced = _price_orders(tables, strict)
    store.seed(upsells=tables.upsells.withColumn("order_id", F.lit(None).cast("long")))
    upsells = store.read("upsells")
    customer_ids = union_by_name(
        df.select("customer_id") for df in (tables.customers, tables.signups)
    )
    validated = materialize(orders.validate_addon_orders(priced, customer_ids, upsells))

    max_upsell_id = upsells.agg(F.max("upsell_id")).first()[0] or 0
    outcomes = validated.drop("is_new")
    rejected = outcomes.where(F.col("outcome") != "booked")
    store.commit(
        {
            "upsells": Append(
                orders.to_upsells(validated.where("is_new"), max_upsell_id)
            ),
            "quarantine": _merge_quarantine(store, validated, rejected, "order_id"),
        }
    )
    return cast_decimals_to_double(outcomes)


def cancellation_window(
    spark: SparkSession, data_dir: str, *, window_end: date = rules.WINDOW_END
) -> DataFrame:
    """Compute the date range in which each subscription can be cancelled."""
    tables = Tables.from_folder(spark, data_dir)
    return cancellations.compute_cancellation_windows(
        tables.subscriptions, tables.customers, window_end
    )


def apply_cancellations(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    window_end: date = rules.WINDOW_END,
) -> DataFrame:
    """Merge cancellation requests into the stored subscriptions and return the updated table."""
    tables = Tables.from_folder(spark, data_dir)
    store = Store(spark, output_dir)
    requests = tables.cancellation_requests
    current = (
        store.read("subscriptions")
        if "subscriptions" in store
        else tables.subscriptions
    )
    updated = cancellations.apply_requests(
        current, tables.customers, requests, window_end
    )
    staged = store.stage("subscriptions", updated)
    rejected = cancellations.get_rejected_requests(requests, staged)
    store.commit(
        {
            "subscriptions": staged,
            "quarantine": _merge_quarantine(store, requests, rejected, "request_id"),
        }
    )
    return cast_decimals_to_double(store.read("subscriptions"))


def _price_signups(tables: Tables) -> DataFrame:
    return pricing.price_subscriptions(
        tables.signups.distinct(), PriceList(tables.price_rules)
    )


def _price_orders(tables: Tables, strict: bool) -> DataFrame:
    return pricing.price_upsells(
        tables.addon_orders, PriceList(tables.price_rules), strict
    )


def _merge_quarantine(
    store: Store, processed: DataFrame, rejected: DataFrame, key: str
) -> DataFrame:
    """Union this run's rejected rows with quarantined rows whose key was not reprocessed."""
    rejected = rejected.withColumnRenamed("outcome", "reason")
    if "quarantine" not in store:
        return rejected
    still_quarantined = store.read("quarantine").join(
        processed.select(key).distinct(), key, "left_anti"
    )
    return rejected.unionByName(still_quarantined)
