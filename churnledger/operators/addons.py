"""Add-on ownership metrics and recommendations, limited to add-ons in the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger.functions.numbers import total
from churnledger.functions.terms import all_not_null, is_churned
from churnledger.operators.pricing import PriceList
from churnledger.operators.series import union_by_name
from churnledger.operators.skew import left_join, lookup
from churnledger.sources.tables import Tables
from churnledger.sources.workspace import materialize


def compute_attach_rates(tables: Tables, prices: PriceList) -> DataFrame:
    """Compute the attach rate and average days to purchase per acquisition channel and add-on."""
    customer_counts = (
        tables.customers.groupBy("acquisition_channel")
        .agg(F.count("*").alias("customers"))
        .transform(prices.for_each, "addon", "upsell_type")
    )
    first_purchases = (
        _filter_listed_addons(tables.upsells, prices)
        .groupBy("customer_id", "upsell_type")
        .agg(F.min("upsell_date").alias("bought"))
        .join(tables.customers, "customer_id")
    )
    return (
        union_by_name([customer_counts, first_purchases])
        .groupBy("acquisition_channel", "upsell_type")
        .agg(
            F.sum("customers").alias("customers"),
            F.count("customer_id").alias("adopters"),
            (F.count("customer_id") / F.sum("customers")).alias("attach_rate"),
            F.avg(F.datediff("bought", "signup_date")).alias("avg_days_to_buy"),
        )
    )


def build_customer_baskets(tables: Tables, prices: PriceList) -> DataFrame:
    """Build each customer's basket (sorted array of owned add-ons) and active subscription flag."""
    baskets = (
        _filter_listed_addons(tables.upsells, prices)
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("upsell_type")).alias("basket"))
    )
    return left_join(
        tables.customers, baskets, tables.subscriptions, on=["customer_id"]
    ).select(
        "customer_id",
        F.coalesce("basket", F.array()).alias("basket"),
        (all_not_null("subscription_id") & ~is_churned()).alias("is_running"),
    )


def pair_shares(baskets: DataFrame, prices: PriceList) -> DataFrame:
    """Compute the share of `owned_type` owners who also own `upsell_type`.

    A null `owned_type` gives the share across all customers. Identical baskets are aggregated
    first, so the number of pairs is bounded by the catalog size.
    """
    owner_count = F.when(
        F.array_contains("basket", F.col("upsell_type")), F.col("count")
    )
    return (
        baskets.groupBy("basket")
        .count()
        .withColumn(
            "owned_type",
            F.explode(F.array_append("basket", F.lit(None).cast("string"))),
        )
        .transform(prices.for_each, "addon", "upsell_type")
        .groupBy("owned_type", "upsell_type")
        .agg((total(owner_count) / F.sum("count")).alias("share"))
    )


def recommend_addons(baskets: DataFrame, co_ownership_rates: DataFrame) -> DataFrame:
    """Recommend the unowned add-on with the highest co-ownership rate for each active customer.

    Customers with no add-ons get the most popular one. Recommendations are computed once per
    distinct basket.
    """
    candidates = (
        baskets.select("basket")
        .distinct()
        .withColumn("owned", F.explode_outer("basket"))
        .join(co_ownership_rates, F.col("owned").eqNullSafe(F.col("owned_type")))
        .where(~F.array_contains("basket", F.col("upsell_type")))
    )
    recommendations = candidates.groupBy("basket").agg(
        F.min_by("upsell_type", F.struct(-F.col("share"), "upsell_type")).alias(
            "upsell_type"
        ),
        F.max("share").alias("score"),
    )
    basis = F.when(F.size("basket") > 0, "owned").otherwise("popular")
    return (
        lookup(baskets.where("is_running"), materialize(recommendations), on=["basket"])
        .where(all_not_null("upsell_type"))
        .select("customer_id", "upsell_type", "score", basis.alias("basis"))
    )


def _filter_listed_addons(upsells: DataFrame, prices: PriceList) -> DataFrame:
    return prices.only_listed(upsells, "addon", "upsell_type")
