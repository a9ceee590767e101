"""Evaluation of the randomised trial of free add-on offers."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnledger.functions.numbers import safe_divide, total
from churnledger.functions.terms import all_not_null
from churnledger.operators.series import create_literal_df, union_by_name

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def get_first_offers(offers: DataFrame) -> DataFrame:
    """Return each customer's first assignment, as later ones are not independent of its outcome."""
    offer_struct = F.struct(*[name for name in offers.columns if name != "customer_id"])
    first_offers = offers.groupBy("customer_id").agg(
        F.min_by(offer_struct, "offer_id").alias("offer")
    )
    return first_offers.select("customer_id", "offer.*")


def get_offers_with_full_follow_up(
    offers: DataFrame, subscriptions: DataFrame, window_end: date, follow_up_days: int
) -> DataFrame:
    """Return first offers made to active subscribers whose follow-up ends by `window_end`.

    `churned` indicates whether the subscription was cancelled within `follow_up_days` of the offer.
    """
    days_to_churn = F.datediff("cancellation_date", "offer_date")
    cutoff_date = window_end - timedelta(days=follow_up_days)
    return (
        get_first_offers(offers)
        .join(subscriptions, "customer_id")
        .where(
            all_not_null("is_treated")
            & F.col("offer_date").between(F.col("start_date"), cutoff_date)
        )
        .where(days_to_churn.isNull() | (days_to_churn > 0))
        .withColumn("churned", (days_to_churn <= follow_up_days).eqNullSafe(True))
    )


def compute_offer_results(
    offers: DataFrame, subscriptions: DataFrame, window_end: date, follow_up_days: int
) -> DataFrame:
    """Compare treatment and control churn within `follow_up_days`, per add-on and overall.

    Customers stay in their assigned arm (intention-to-treat), because acceptance is not random.
    """
    is_treated = F.col("is_treated")
    churned = F.col("churned")
    count_conditions = {
        "treated": is_treated,
        "controls": ~is_treated,
        "accepted": is_treated & F.col("accepted_flag"),
        "treated_lost": is_treated & churned,
        "controls_lost": ~is_treated & churned,
    }
    addon_counts = (
        get_offers_with_full_follow_up(
            offers, subscriptions, window_end, follow_up_days
        )
        .groupBy("upsell_type")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .withColumn("is_total", F.explode(F.lit([False, True])))
    )
    total_placeholder = create_literal_df(
        offers.sparkSession, [(True,)], "is_total boolean"
    )

    def churn_rate(arm: str) -> Column:
        return safe_divide(F.col(f"{arm}_lost"), F.col(arm))

    def variance(arm: str) -> Column:
        return safe_divide(churn_rate(arm) * (1 - churn_rate(arm)), F.col(arm))

    uplift = churn_rate("controls") - churn_rate("treated")
    margin_of_error = Z_95 * F.sqrt(variance("treated") + variance("controls"))
    return (
        union_by_name([addon_counts, total_placeholder])
        .groupBy(
            "is_total",
            F.when(~F.col("is_total"), F.col("upsell_type")).alias("upsell_type"),
        )
        .agg(*[total(name).alias(name) for name in count_conditions])
        .withColumns(
            {
                "treated_churn": churn_rate("treated"),
                "control_churn": churn_rate("controls"),
                "uplift": uplift,
                "ci_low": uplift - margin_of_error,
                "ci_high": uplift + margin_of_error,
            }
        )
        .drop("treated_lost", "controls_lost")
    )
