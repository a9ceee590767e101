"""Pricing for subscriptions and add-ons."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.dates import month_label, to_month_number
from churnledger.functions.numbers import MONEY, clamp, safe_divide
from churnledger.functions.terms import all_not_null
from churnledger.operators.skew import lookup


class PriceList:
    """Lookup table of price rules by kind: region, channel or addon.

    A small table is broadcast. A large one uses a skew-resistant join so that rows with a
    frequent label do not all end up in one task.
    """

    def __init__(self, price_rules: DataFrame):
        self._rules = price_rules

    def listed(
        self, kind: str, label_col: str, amount_col: str = "list_price"
    ) -> DataFrame:
        """Return the rules of one kind, with columns aliased to `label_col` and `amount_col`."""
        matching_rules = self._rules.where(F.col("kind") == kind)
        return matching_rules.select(
            F.col("label").alias(label_col), F.col("amount").alias(amount_col)
        )

    def with_amount(
        self, df: DataFrame, kind: str, label_col: str, amount_col: str = "list_price"
    ) -> DataFrame:
        """Add `amount_col` by exact match on `label_col`; unmatched labels get null."""
        priced = lookup(df, self.listed(kind, label_col, amount_col), on=[label_col])
        return priced.select(*df.columns, amount_col)

    def only_listed(self, df: DataFrame, kind: str, label_col: str) -> DataFrame:
        """Filter to rows whose `label_col` value has a list price."""
        return (
            self.with_amount(df, kind, label_col)
            .where(all_not_null("list_price"))
            .drop("list_price")
        )

    def for_each(self, df: DataFrame, kind: str, label_col: str) -> DataFrame:
        """Explode each row into one row per listed label of the given kind."""
        labels = self.listed(kind, label_col).agg(F.collect_list(label_col)).scalar()
        return df.withColumn(label_col, labels).withColumn(
            label_col, F.explode(label_col)
        )


def price_subscriptions(
    signups: DataFrame,
    prices: PriceList,
    min_fee: Decimal = rules.MIN_FEE,
    max_fee: Decimal = rules.MAX_FEE,
) -> DataFrame:
    """Add monthly_fee: the base fee adjusted for region and channel, clamped to the fee limits.

    The fee is null if the region or channel is unlisted; there is no fallback price.
    """
    quotes = prices.with_amount(signups, "region", "region", "for_region")
    quotes = prices.with_amount(quotes, "channel", "acquisition_channel", "for_channel")
    fee = clamp(
        F.col("base_fee") + F.col("for_region") + F.col("for_channel"), min_fee, max_fee
    )
    return quotes.withColumn("monthly_fee", fee.cast(MONEY)).drop(
        "for_region", "for_channel"
    )


def price_upsells(
    orders: DataFrame, prices: PriceList, strict: bool = False
) -> DataFrame:
    """Add upsell_monthly_fee from the catalogue. An unknown add-on is null, or fails if strict."""
    priced = prices.with_amount(orders, "addon", "upsell_type", "upsell_monthly_fee")
    if strict and (
        unknown := priced.where(F.col("upsell_monthly_fee").isNull()).first()
    ):
        raise ValueError(f"add-on {unknown.upsell_type!r} is not in the catalogue")
    return priced


def find_unlisted_labels(
    df: DataFrame, label_col: str, kind: str, prices: PriceList
) -> DataFrame:
    """Return each label missing from the price list, with its record count and a suggested match.

    The suggestion is the first listed label, in sort order, that matches the trimmed value
    ignoring case and accents.
    """
    listed_prices = prices.listed(kind, "label")
    collated_groups = listed_prices.groupBy(
        F.collate("label", "UNICODE_CI_AI").alias("loosely")
    )
    return (
        df.where(all_not_null(label_col))
        .groupBy(F.col(label_col).alias("label"))
        .agg(F.count_distinct(df.columns[0]).alias("records"))
        .join(listed_prices, "label", "left_anti")
        .withColumn("loosely", F.collate(F.trim("label"), "UNICODE_CI_AI"))
        .join(
            collated_groups.agg(F.min("label").alias("suggestion")), "loosely", "left"
        )
        .drop("loosely")
    )


def compute_addon_discounts(upsells: DataFrame, prices: PriceList) -> DataFrame:
    """Compute discounts against the list price by month of sale and add-on type."""
    fee = F.col("upsell_monthly_fee")
    list_price = F.col("list_price")
    total_discount = F.sum(F.greatest(list_price - fee, F.lit(0)))
    return (
        prices.with_amount(upsells, "addon", "upsell_type")
        .where(all_not_null("list_price", "upsell_monthly_fee", "upsell_date"))
        .distinct()
        .groupBy(to_month_number("upsell_date").alias("year_month"), "upsell_type")
        .agg(
            F.count("*").alias("sold"),
            F.count_if(fee < list_price).alias("discounted"),
            F.count_if(fee <= 0).alias("given_away"),
            total_discount.alias("monthly_fees_forgone"),
            safe_divide(total_discount, F.sum(list_price)).alias("discount_rate"),
        )
        .withColumn("year_month", month_label(F.col("year_month")))
    )
