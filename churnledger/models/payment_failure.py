"""Payment failure prediction from each account's prior payment history."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.numbers import flag, null_to_zero
from churnledger.functions.terms import is_completed_attempt, is_failed
from churnledger.models import classifier
from churnledger.operators.skew import lookup, transform_by_keys

# Pseudo-counts that smooth short histories towards the typical 3% failure rate.
PRIOR_FAILED, PRIOR_PAID = 0.3, 9.7

FEATURES = {
    "history": "failure_log_odds",
    "history_squared": "failure_log_odds * failure_log_odds",
    "retry": "is_retry",
    "recent_failure": "failed_lately",
}
STATE_COLUMNS = ["failure_log_odds", "is_retry", "failed_lately"]


def get_payment_attempts(payments: DataFrame) -> DataFrame:
    """Return completed payment attempts with an is_failed flag, without deduplicating them."""
    return payments.where(is_completed_attempt()).select(
        "payment_id",
        "customer_id",
        "payment_date",
        flag(is_failed()).alias("is_failed"),
    )


def build_daily_account_features(payments: DataFrame) -> DataFrame:
    """Compute failed and paid counts and start-of-day features per account and day.

    The window runs over days, not payments, so the date range bounds each account's partition.
    """
    window = Window.partitionBy("customer_id").orderBy("payment_date")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    failed, paid = (
        null_to_zero(F.sum(name).over(window)) for name in ("failed", "paid")
    )
    last_failure = F.max(F.when(F.col("failed") > 0, F.col("payment_date"))).over(
        window
    )
    days_since_failure = F.datediff("payment_date", last_failure)
    state_columns = {
        "failure_log_odds": F.rint(
            10 * F.log((failed + PRIOR_FAILED) / (paid + PRIOR_PAID))
        )
        / 10,
        "is_retry": days_since_failure < rules.CYCLE_DAYS / 2,
        "failed_lately": days_since_failure <= 3 * rules.CYCLE_DAYS,
    }

    def build_features(attempts: DataFrame) -> DataFrame:
        return (
            attempts.distinct()
            .groupBy("customer_id", "payment_date")
            .agg(
                F.sum("is_failed").alias("failed"),
                F.sum(1 - F.col("is_failed")).alias("paid"),
            )
            .withColumns(state_columns)
        )

    return transform_by_keys(
        get_payment_attempts(payments),
        ["customer_id"],
        build_features,
        sampled=payments,
    )


def train(
    daily_features: DataFrame, cutoff: date, path: str | None = None
) -> PipelineModel:
    """Fit on all attempts before `cutoff`, using one weighted example per state and outcome."""
    examples = (
        daily_features.where(F.col("payment_date") < cutoff)
        .groupBy(*STATE_COLUMNS)
        .agg(F.array(F.sum("paid"), F.sum("failed")).alias("outcomes"))
        .select(*STATE_COLUMNS, F.posexplode("outcomes").alias("label", "weight"))
    )
    return classifier.train(examples, FEATURES, path)


def score(
    payments: DataFrame, daily_features: DataFrame, model: PipelineModel, cutoff: date
) -> DataFrame:
    """Return each attempt on or after `cutoff` with its outcome and predicted fail_prob."""
    is_scored = F.col("payment_date") >= cutoff
    join_keys = ["customer_id", "payment_date"]
    predictions = classifier.predict(
        model, daily_features.where(is_scored), "fail_prob"
    )
    fail_probs = predictions.select(*join_keys, "fail_prob")
    scored = lookup(
        get_payment_attempts(payments).where(is_scored),
        fail_probs,
        on=join_keys,
        sampled=payments,
    )
    return scored.distinct().drop("payment_date")
