"""Uplift model for the effect of an add-on offer on churn, trained on the randomized trial.

A single logistic regression predicts churn in both arms, with a treatment interaction term for
each potential effect modifier. Because assignment was random, the difference between a
customer's control and treatment predictions estimates the causal effect of the offer.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.numbers import flag, integer_divide
from churnledger.functions.scores import SCORE_DECIMAL_PLACES
from churnledger.models import churn, classifier
from churnledger.operators.ordered import number_rows
from churnledger.operators.skew import lookup
from churnledger.operators.trials import get_offers_with_full_follow_up
from churnledger.sources.tables import Tables
from churnledger.sources.workspace import materialize

_EFFECT_MODIFIERS = (
    "installation_delay",
    "early_tickets",
    "contract_length",
    "no_addon",
    *churn.CATEGORICAL_COLUMNS,
)


def build_subscriber_features(tables: Tables) -> DataFrame:
    """Build subscriber features as of 60 days after signup, before treatment assignment."""
    signups = tables.customers.select("customer_id", "signup_date")
    is_early = F.datediff("upsell_date", "signup_date").between(0, rules.TICKET_DAYS)
    early_upsells = lookup(tables.upsells, signups, on=["customer_id"]).where(is_early)
    pretreatment_tables = Tables(
        lambda name: early_upsells if name == "upsells" else tables[name]
    )
    return churn.build_examples(pretreatment_tables).drop("is_churned")


def get_trial_outcomes(
    tables: Tables, window_end: date, follow_up_days: int
) -> DataFrame:
    """Return the trial arm and follow-up churn label for customers with complete follow-up."""
    offers = get_offers_with_full_follow_up(
        tables.addon_offers, tables.subscriptions, window_end, follow_up_days
    )
    return offers.select(
        "customer_id", "is_treated", flag(F.col("churned")).alias("is_churned")
    )


def train(
    features: DataFrame, trial_outcomes: DataFrame, path: str | None = None
) -> PipelineModel:
    """Fit the model on trial subscribers outside the holdout set, saving it to `path` if given."""
    training = materialize(
        features.where(~F.col("is_holdout")).join(trial_outcomes, "customer_id")
    )
    control_factors = churn.build_factors(training.where(~F.col("is_treated")))
    treated_factors = churn.build_target_encoded_factors(training.where("is_treated"))
    encodings = (control_factors, treated_factors)
    modifiers = [
        sql
        for factors in encodings
        for name in _EFFECT_MODIFIERS
        for sql in factors.get(name, [])
    ]
    treatment_terms = [
        "is_treated",
        *(f"if(is_treated, {sql}, NULL)" for sql in modifiers),
    ]
    return churn.train(training, control_factors | {"offer": treatment_terms}, path)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Predict uplift per subscriber: churn probability without an offer minus that with one."""
    for output_column, is_treated in (("without_offer", False), ("with_offer", True)):
        df = classifier.predict(
            model, df.withColumn("is_treated", F.lit(is_treated)), output_column
        )
    uplift = F.round(F.col("without_offer") - F.col("with_offer"), SCORE_DECIMAL_PLACES)
    return df.select("customer_id", "is_holdout", uplift.alias("uplift"))


def evaluate_holdout_terciles(
    scores: DataFrame, trial_outcomes: DataFrame
) -> DataFrame:
    """Compare predicted and observed effects in the holdout set by uplift tercile (1 is lowest)."""
    holdout = materialize(
        scores.where("is_holdout").join(trial_outcomes, "customer_id")
    )
    tercile = integer_divide(3 * (F.col("place") - 1), max(holdout.count(), 1)) + 1
    churned = F.col("is_churned")
    is_treated = F.col("is_treated")
    control_rate = F.avg(F.when(~is_treated, churned))
    treated_rate = F.avg(F.when(is_treated, churned))
    return (
        number_rows(holdout, ["uplift", "customer_id"], "place")
        .groupBy(tercile.alias("third"))
        .agg(
            F.count("*").alias("customers"),
            F.avg("uplift").alias("predicted_effect"),
            (control_rate - treated_rate).alias("observed_effect"),
        )
    )
