"""Churn analysis: segmentation, association tests and point-in-time features."""

import math
from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.dates import month_end, month_number, to_month_number
from churnledger.functions.numbers import (
    to_decimal,
    flag,
    null_to_zero,
    safe_divide,
    total,
)
from churnledger.functions.terms import (
    delay_bucket,
    all_not_null,
    is_churned,
    is_failed,
)
from churnledger.operators.customers import build_subscribers
from churnledger.operators.series import union_by_name, explode_range
from churnledger.operators.skew import left_join
from churnledger.operators.views import PROFILE_COLUMNS
from churnledger.sources.tables import Tables
from churnledger.sources.workspace import materialize

FLAG_COLUMNS = ("has_ticket", "has_upsell")


def count_churn(subscriptions: DataFrame, *keys: Column | str) -> DataFrame:
    """Count total and churned customers per group."""
    return subscriptions.groupBy(*keys).agg(
        F.count("*").alias("customers"), F.count_if(is_churned()).alias("churned")
    )


def build_segment_cube(tables: Tables) -> DataFrame:
    """Aggregate churn and lost fees over all 16 grouping sets of the four profile attributes.

    Pre-aggregates to the finest grain so the cube's 16x expansion applies to groups, not customers.
    """
    base_counts = (
        build_subscribers(tables)
        .groupBy(*PROFILE_COLUMNS)
        .agg(
            F.count("*").alias("customers"),
            F.count_if(is_churned()).alias("churned"),
            total(F.when(is_churned(), F.col("monthly_fee"))).alias("lost_fees"),
        )
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("customers", "churned", "lost_fees")
    ]
    return (
        base_counts.cube(*PROFILE_COLUMNS)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *sum_exprs)
        .withColumn("churn_rate", F.col("churned") / F.col("customers"))
        .select(
            "rolled_up",
            *PROFILE_COLUMNS,
            "customers",
            "churned",
            "churn_rate",
            "lost_fees",
        )
    )


def compute_driver_strength(tables: Tables) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between churn and each of seven attributes."""
    attributes = [*PROFILE_COLUMNS, "delay_bucket", *FLAG_COLUMNS]
    subscribers = build_subscribers(tables, FLAG_COLUMNS, installed=True)
    subscribers = subscribers.withColumn("delay_bucket", delay_bucket())
    base_counts = materialize(count_churn(subscribers, *attributes))
    n_total, n_churned = _collect_totals(base_counts)

    all_drivers = base_counts.sparkSession.tvf.explode(F.lit(attributes)).toDF("driver")

    # Churn is binary, so each level's two contingency cells reduce to one term over exact integers.
    residual = (
        to_decimal(F.col("churned")) * n_total
        - to_decimal(F.col("customers")) * n_churned
    ).cast("double")
    denominator = F.lit(float(n_churned * (n_total - n_churned)))
    chi_square = safe_divide(
        F.sum(residual * residual / F.col("customers")), denominator
    )
    return (
        union_by_name([_count_by_level(base_counts, attributes), all_drivers])
        .groupBy("driver")
        .agg(F.count("customers").alias("levels"), chi_square.alias("chi_square"))
        .withColumn(
            "cramers_v", F.sqrt(safe_divide(F.col("chi_square"), F.lit(n_total)))
        )
    )


def mine_segment_rules(
    tables: Tables,
    min_customers: int = 20,
    min_share: float = 0.01,
    min_lift: float = 1.5,
) -> DataFrame:
    """Find attribute value combinations with minimum support and churn lift of at least `min_lift`.

    Attributes that a segment does not constrain are null. Thresholds use integer arithmetic.
    """
    attributes = [*PROFILE_COLUMNS, "over_sla", *FLAG_COLUMNS]
    subscribers = (
        build_subscribers(tables, FLAG_COLUMNS)
        .join(tables.installations, "customer_id", "left")
        .withColumn(
            "over_sla", (F.col("installation_delay_days") > rules.SLA_DAYS).cast("int")
        )
    )
    base_counts = materialize(count_churn(subscribers, *attributes))
    n_total, n_churned = _collect_totals(base_counts)
    min_support = max(min_customers, math.ceil(Fraction(str(min_share)) * n_total))

    # A value below minimum support cannot appear in any segment, so replace it with null.
    # This bounds the number of groups to explode, regardless of attribute cardinality.
    frequent_levels = (
        _count_by_level(base_counts, attributes)
        .where(F.col("customers") >= min_support)
        .collect()
    )
    frequent_values = {
        name: [row.level for row in frequent_levels if row.driver == name]
        for name in attributes
    }
    segments = _sum_counts(
        base_counts,
        *[
            F.when(F.col(c).cast("string").isin(frequent_values[c]), F.col(c)).alias(c)
            for c in attributes
        ],
    )

    # Explode each non-null value into itself and a null wildcard; a null yields only the wildcard.
    for name in attributes:
        choices = F.array_distinct(F.array(name, F.lit(None)))
        segments = segments.withColumn(name, F.explode(choices))

    observed = to_decimal(F.col("churned")) * n_total
    expected = to_decimal(F.col("customers")) * n_churned
    lift = Fraction(str(min_lift))
    return (
        _sum_counts(segments.dropna(how="all", subset=attributes), *attributes)
        .where(F.col("customers") >= min_support)
        .where(
            (expected > 0) & (observed * lift.denominator >= expected * lift.numerator)
        )
        .withColumn("lift", safe_divide(observed, expected))
    )


def _sum_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("customers", "churned")]
    )


def _count_by_level(counts: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Sum the counts by attribute (`driver`) and value (`level`, cast to string)."""
    string_cols = [F.col(name).cast("string") for name in attributes]
    unpivoted = counts.unpivot(["customers", "churned"], string_cols, "driver", "level")
    return _sum_counts(unpivoted, "driver", "level")


def _collect_totals(counts: DataFrame) -> tuple[int, int]:
    return tuple(counts.agg(total("customers"), total("churned")).first())


def estimate_upsell_effect(tables: Tables) -> DataFrame:
    """Estimate the crude and stratified churn rate difference between add-on buyers and others.

    Stratifies by signup quarter, age group, channel and delay bucket. Strata are weighted by
    buyer count, so the adjusted difference applies to the customers who bought an add-on.
    """
    is_buyer = F.col("has_upsell") == 1
    quarter = F.trunc("signup_date", "quarter")
    rate_diff = F.try_divide("buyers_lost", "buyers") - F.try_divide(
        "others_lost", "others"
    )
    strata = (
        build_subscribers(tables, ["has_upsell"], installed=True)
        .groupBy(quarter, "age_group", "acquisition_channel", delay_bucket())
        .agg(
            F.count_if(is_buyer).alias("buyers"),
            F.count_if(is_buyer & is_churned()).alias("buyers_lost"),
            F.count_if(~is_buyer).alias("others"),
            F.count_if(~is_buyer & is_churned()).alias("others_lost"),
        )
        .withColumn("gap", rate_diff)
    )

    def churn_rate(group: str) -> Column:
        return F.try_divide(F.sum(f"{group}_lost"), F.sum(group))

    matched_buyers = total(F.when(all_not_null("gap"), F.col("buyers")))
    return strata.agg(
        F.count("gap").alias("strata"),
        matched_buyers.alias("matched_buyers"),
        (churn_rate("buyers") - churn_rate("others")).alias("crude_gap"),
        F.try_divide(F.sum(F.col("gap") * F.col("buyers")), matched_buyers).alias(
            "adjusted_gap"
        ),
    )


def build_month_end_snapshots(
    tables: Tables, first_month: date, last_month: date
) -> DataFrame:
    """Build month-end features and a 30-day churn label for each active subscription.

    Features use no data dated after the snapshot, which prevents leakage in training. All joins
    are at customer grain; the snapshot rows themselves are never shuffled.
    """
    min_month = F.lit(month_number(first_month))
    max_month = F.lit(month_number(last_month))

    def explode_months(start: Column, stop: Column) -> Column:
        return explode_range(
            F.greatest(to_month_number(start), min_month),
            F.least(to_month_number(stop) - 1, max_month),
        )

    day = F.col("day")
    tickets = tables.support_tickets.select(
        "customer_id", "ticket_id", F.col("created_date").alias("day")
    )
    failed_payments = tables.payments.where(is_failed()).select(
        "customer_id", "payment_id", F.col("payment_date").alias("day")
    )
    count_exprs = [
        F.count("ticket_id").alias("tickets"),
        F.count("payment_id").alias("failures"),
    ]
    event_counts_by_month = (
        union_by_name([tickets, failed_payments])
        .where(all_not_null("customer_id", "day"))
        .distinct()
        .withColumn(
            "month", explode_months(day, F.date_add(day, rules.TICKET_DAYS + 1))
        )
        .groupBy("customer_id", "month")
        .agg(F.struct(*count_exprs).alias("counts"))
        .groupBy("customer_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "counts"))).alias(
                "trouble"
            )
        )
    )
    first_addons = tables.upsells.groupBy("customer_id").agg(
        F.min("upsell_date").alias("bought")
    )

    subscriptions = tables.subscriptions.where(all_not_null("start_date"))
    snapshot_date = F.col("snapshot_date")
    event_counts = F.try_element_at("trouble", "month")
    return (
        left_join(
            subscriptions, event_counts_by_month, first_addons, on=["customer_id"]
        )
        .withColumn(
            "month", explode_months(F.col("start_date"), F.col("cancellation_date"))
        )
        .withColumn("snapshot_date", month_end(F.col("month")))
        .select(
            "customer_id",
            snapshot_date,
            F.datediff(snapshot_date, "start_date").alias("tenure_days"),
            null_to_zero(event_counts["tickets"]).alias("tickets_60d"),
            null_to_zero(event_counts["failures"]).alias("failed_payments_60d"),
            flag(F.col("bought") <= snapshot_date).alias("has_upsell"),
            flag(F.datediff("cancellation_date", snapshot_date) <= 30).alias(
                "churned_next_30d"
            ),
        )
    )
