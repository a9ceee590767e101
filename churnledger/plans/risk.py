"""Jobs built on the churn scorecard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from churnledger.functions.numbers import cast_decimals_to_double
from churnledger.functions.scores import DEFAULT_SCORECARD, Scorecard
from churnledger.models.regressions import load_fitted_scorecard
from churnledger.operators import risk
from churnledger.sources.store import Store
from churnledger.sources.tables import Tables


def churn_risk_score(
    spark: SparkSession,
    data_dir: str,
    *,
    card: Scorecard = DEFAULT_SCORECARD,
    weights_dir: str | None = None,
) -> DataFrame:
    """Score every customer's churn risk from installation delay, early tickets and add-ons.

    `card` holds the weights, the SLA and the early-ticket window. To score with refitted
    weights instead, pass the output directory of `refit_churn_scorecard` as `weights_dir`.
    """
    if weights_dir:
        card = load_fitted_scorecard(Store(spark, weights_dir).read("weights"), card)
    return cast_decimals_to_double(
        risk.scores(Tables.from_folder(spark, data_dir), card)
    )


def scorecard_calibration(
    spark: SparkSession, data_dir: str, *, card: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Compare predicted churn with actual cancellations for each risk band."""
    return risk.compute_calibration(Tables.from_folder(spark, data_dir), card)


def scorecard_quality_by_cohort(
    spark: SparkSession, data_dir: str, *, card: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Evaluate the scorecard's ranking quality and fit for each quarterly signup cohort."""
    return risk.evaluate_by_cohort(Tables.from_folder(spark, data_dir), card)


def retention_call_list(
    spark: SparkSession,
    data_dir: str,
    *,
    card: Scorecard = DEFAULT_SCORECARD,
    per_region: int = 100,
) -> DataFrame:
    """List the active customers with the most monthly revenue at risk in each region."""
    tables = Tables.from_folder(spark, data_dir)
    return cast_decimals_to_double(risk.build_call_list(tables, card, per_region))


def risk_revenue_frontier(
    spark: SparkSession, data_dir: str, *, card: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Find active customers on the churn risk/revenue Pareto frontier, by region and overall."""
    return cast_decimals_to_double(
        risk.find_risk_revenue_frontier(Tables.from_folder(spark, data_dir), card)
    )


def sla_what_if(
    spark: SparkSession,
    data_dir: str,
    *,
    card: Scorecard = DEFAULT_SCORECARD,
    max_delays: Sequence[int] = (2, 5, 7),
) -> DataFrame:
    """Estimate the customers and fees retained under each cap on installation delay."""
    tables = Tables.from_folder(spark, data_dir)
    return cast_decimals_to_double(risk.simulate_sla_caps(tables, card, max_delays))
