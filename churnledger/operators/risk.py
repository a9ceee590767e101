"""Churn scoring, evaluation and retention targeting based on the fixed scorecard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnledger.functions.dates import quarter_label
from churnledger.functions.numbers import safe_divide, total
from churnledger.functions.scores import (
    SCORE_DECIMAL_PLACES,
    DEFAULT_SCORECARD,
    Scorecard,
)
from churnledger.functions.terms import all_not_null, is_churned
from churnledger.operators.churn import count_churn
from churnledger.operators.customers import with_addon_fees, with_early_tickets
from churnledger.operators.frontier import find_pareto_frontier
from churnledger.operators.quality import evaluate_scores
from churnledger.operators.skew import lookup, top_n_per_group
from churnledger.sources.tables import Tables
from churnledger.sources.workspace import materialize


def build_risk_features(
    tables: Tables, scorecard: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Return all customers with the installation, early ticket and add-on fee scoring features."""
    customers = with_early_tickets(
        tables.customers, tables.support_tickets, scorecard.ticket_days
    )
    with_installations = customers.join(tables.installations, "customer_id", "left")
    return with_addon_fees(with_installations, tables.upsells)


def scores(tables: Tables, scorecard: Scorecard = DEFAULT_SCORECARD) -> DataFrame:
    """Compute each customer's churn score, which is null if the installation delay is unknown."""
    return build_risk_features(tables, scorecard).select(
        "customer_id",
        "tickets_first_60d",
        "has_upsell",
        F.round(scorecard.log_odds(), SCORE_DECIMAL_PLACES).alias("churn_logit"),
        scorecard.probability().alias("churn_prob"),
    )


def score_subscribers(
    tables: Tables, scorecard: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Return the customers who have a subscription and can be scored, with their `churn_prob`."""
    return (
        build_risk_features(tables, scorecard)
        .where(all_not_null("installation_delay_days"))
        .join(tables.subscriptions, "customer_id")
        .withColumn("churn_prob", scorecard.probability())
    )


def compute_calibration(
    tables: Tables, scorecard: Scorecard = DEFAULT_SCORECARD, num_bands: int = 20
) -> DataFrame:
    """Compare predicted and actual churn per score band, with cumulative gain from the top band."""
    score = F.col("churn_prob")
    customer_count = F.sum("customers")
    band_stats = (
        count_churn(score_subscribers(tables, scorecard), score)
        .groupBy(F.floor(score * num_bands).cast("int").alias("band"))
        .agg(
            customer_count.alias("customers"),
            F.sum("churned").alias("churned"),
            safe_divide(F.sum(score * F.col("customers")), customer_count).alias(
                "mean_score"
            ),
            (F.sum("churned") / customer_count).alias("churn_rate"),
        )
    )
    global_window = Window.partitionBy()
    cumulative_churn = F.sum("churned").over(global_window.orderBy(F.desc("band")))
    return band_stats.withColumn(
        "captured_share",
        safe_divide(cumulative_churn, F.sum("churned").over(global_window)),
    )


def evaluate_by_cohort(
    tables: Tables, scorecard: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Compute the scorecard's AUC and Brier score for each quarterly signup cohort."""
    cohorts = (
        score_subscribers(tables, scorecard)
        .where(all_not_null("signup_date"))
        .withColumn("quarter", F.trunc("signup_date", "quarter"))
    )
    return evaluate_scores(
        cohorts, F.col("churn_prob"), is_churned(), ["quarter"]
    ).select(
        quarter_label("quarter").alias("signup_quarter"),
        F.col("rows").alias("customers"),
        F.col("positives").alias("churned"),
        "auc",
        "brier",
    )


def build_call_list(
    tables: Tables, scorecard: Scorecard = DEFAULT_SCORECARD, per_region: int = 100
) -> DataFrame:
    """Return the active customers with the most monthly revenue at risk in each region."""
    revenue_at_risk = F.col("churn_prob") * F.col("total_monthly_fee")
    active = _score_active_subscribers(tables, scorecard).withColumn(
        "revenue_at_risk", revenue_at_risk
    )
    order_by = [F.desc("revenue_at_risk"), F.asc("customer_id")]
    return top_n_per_group(
        active, ["region"], order_by, per_region, "customer_id"
    ).select(
        "customer_id",
        "region",
        F.col("rank").alias("call_rank"),
        "churn_prob",
        "total_monthly_fee",
        "revenue_at_risk",
    )


def find_risk_revenue_frontier(
    tables: Tables, scorecard: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Return the active customers on their region's Pareto frontier of risk and monthly revenue.

    `is_overall` flags those who are also on the frontier across all regions.
    """
    objectives = ["churn_prob", "total_monthly_fee"]
    active = materialize(
        _score_active_subscribers(tables, scorecard).select(
            "customer_id", "region", *objectives
        )
    )
    regional = materialize(find_pareto_frontier(active, ["region"], *objectives))
    # The regional frontiers suffice: any dominated point is dominated by a point on one of them.
    overall = find_pareto_frontier(
        regional.select(*objectives).distinct(), [], *objectives
    )
    flagged = lookup(
        regional, overall.withColumn("is_overall", F.lit(True)), on=objectives
    )
    return flagged.select(
        *regional.columns, all_not_null("is_overall").alias("is_overall")
    )


def _score_active_subscribers(tables: Tables, scorecard: Scorecard) -> DataFrame:
    return (
        score_subscribers(tables, scorecard)
        .where(all_not_null("monthly_fee") & ~is_churned())
        .withColumn("total_monthly_fee", F.col("monthly_fee") + F.col("upsell_fee"))
    )


def simulate_sla_caps(
    tables: Tables,
    scorecard: Scorecard = DEFAULT_SCORECARD,
    max_delays: Sequence[int] = (2, 5, 7),
) -> DataFrame:
    """Estimate the customers and fees retained per region under each installation delay cap."""
    delay = F.col("installation_delay_days")
    cap = F.col("max_delay")
    customer_count = F.col("customers")
    segments = (
        score_subscribers(tables, scorecard)
        .groupBy("region", delay, "tickets_first_60d", "has_upsell")
        .agg(F.count("*").alias("customers"), total("monthly_fee").alias("fees"))
    )
    risk_reduction = scorecard.probability() - scorecard.probability(
        F.least(delay, cap)
    )
    return (
        segments.withColumn("max_delay", F.explode(F.lit(list(max_delays))))
        .groupBy(cap, "region")
        .agg(
            F.sum(customer_count).alias("customers"),
            total(F.when(delay > cap, customer_count)).alias("affected"),
            F.sum(scorecard.probability() * customer_count).alias("expected_churn"),
            F.sum(risk_reduction * customer_count).alias("customers_kept"),
            F.sum(risk_reduction * F.col("fees")).alias("fees_kept"),
        )
    )
