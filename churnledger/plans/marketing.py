"""Jobs for campaigns and add-on sales."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.numbers import cast_decimals_to_double
from churnledger.functions.scores import early_ticket_probability
from churnledger.operators import addons, campaigns, pricing, trials
from churnledger.operators.pricing import PriceList
from churnledger.sources.store import Store
from churnledger.sources.tables import Tables
from churnledger.sources.workspace import materialize


def sample_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = rules.CAMPAIGN_SEED,
    offer_rate: float = rules.ADDON_OFFER_RATE,
) -> DataFrame:
    """Sample reproducible cohorts: add-on offers at a fixed rate and care calls by ticket risk."""
    tables = Tables.from_folder(spark, data_dir)
    installed_customers = tables.customers.join(tables.installations, "customer_id")
    ticket_prob = early_ticket_probability(
        F.col("installation_delay_days"), F.col("first_time_success_flag")
    )
    all_customers = tables.customers
    offer_cohort = campaigns.sample_cohort(
        all_customers, "customer_id", "addon_offer", offer_rate, seed
    )
    call_cohort = campaigns.sample_cohort(
        installed_customers, "customer_id", "care_call", ticket_prob, seed
    )
    return offer_cohort.unionByName(call_cohort)


def assign_weighted(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = rules.CAMPAIGN_SEED,
    weights: Mapping[str, float] = rules.CHANNEL_WEIGHTS,
) -> DataFrame:
    """Assign customers deterministically to weighted arms (the contact channels by default)."""
    customers = Tables.from_folder(spark, data_dir).customers.select("customer_id")
    return campaigns.assign_weighted(customers, "customer_id", "arm", weights, seed)


def addon_attach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attach rates and time from signup to purchase, by channel and add-on."""
    tables = Tables.from_folder(spark, data_dir)
    return addons.compute_attach_rates(tables, PriceList(tables.price_rules))


def addon_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recurring revenue lost by selling add-ons below list price."""
    tables = Tables.from_folder(spark, data_dir)
    discounts = pricing.compute_addon_discounts(
        tables.upsells, PriceList(tables.price_rules)
    )
    return cast_decimals_to_double(discounts)


def offer_trial_results(
    spark: SparkSession,
    data_dir: str,
    *,
    window_end: date = rules.WINDOW_END,
    days: int = 180,
) -> DataFrame:
    """Measure the churn reduction from each add-on offer in the randomised trial."""
    tables = Tables.from_folder(spark, data_dir)
    return trials.compute_offer_results(
        tables.addon_offers, tables.subscriptions, window_end, days
    )


def next_best_addon(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Recommend an add-on to each active customer and save the underlying co-ownership rates."""
    tables = Tables.from_folder(spark, data_dir)
    store = Store(spark, output_dir)
    prices = PriceList(tables.price_rules)
    baskets = materialize(addons.build_customer_baskets(tables, prices))
    store.commit({"pair_shares": addons.pair_shares(baskets, prices)})
    return addons.recommend_addons(baskets, store.read("pair_shares"))
