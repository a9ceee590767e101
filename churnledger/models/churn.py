"""Churn model training, reason codes and add-on uplift estimation."""

from collections import defaultdict
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.numbers import flag, null_to_zero
from churnledger.functions.scores import SCORE_DECIMAL_PLACES
from churnledger.functions.terms import all_not_null, is_churned
from churnledger.models import classifier
from churnledger.operators.ordered import number_rows
from churnledger.operators.risk import build_risk_features
from churnledger.operators.skew import lookup
from churnledger.operators.views import PROFILE_COLUMNS
from churnledger.sources.tables import Tables
from churnledger.sources.workspace import materialize

HOLDOUT_MODULUS = 5
CATEGORICAL_COLUMNS = ("region", "age_group", "acquisition_channel")
# Categories are hashed into this many buckets to bound the model size, even on dirty data.
CATEGORY_BUCKETS = 4096
# Prior weight, in customers, for smoothing a category's churn rate towards the overall rate.
CATEGORY_PRIOR_CUSTOMERS = 50

Factors = dict[str, list[str]]


def build_examples(tables: Tables) -> DataFrame:
    """Build each subscriber's early features and churn label. Every fifth id is held out.

    Status, cancellation date and later tickets are excluded to prevent target leakage.
    """
    return (
        build_risk_features(tables)
        .join(tables.subscriptions, "customer_id")
        .select(
            "customer_id",
            (F.col("customer_id") % HOLDOUT_MODULUS == 0).alias("is_holdout"),
            flag(is_churned()).alias("is_churned"),
            *PROFILE_COLUMNS,
            F.coalesce("start_date", "signup_date").alias("start_date"),
            "monthly_fee",
            F.col("installation_delay_days").alias("delay"),
            "first_time_success_flag",
            "tickets_first_60d",
            "has_upsell",
        )
    )


def label_within_horizon(
    examples: DataFrame, tables: Tables, as_of: date, days: int
) -> DataFrame:
    """Keep examples observed for at least `days`, and set is_churned for that horizon only.

    Every example then has the same observation window, so a model cannot learn from its length.
    """
    churned_in_horizon = F.datediff("cancellation_date", "start_date") <= days
    return (
        examples.where(F.col("start_date") <= as_of - timedelta(days=days))
        .join(
            tables.subscriptions.select("customer_id", "cancellation_date"),
            "customer_id",
        )
        .withColumn("is_churned", flag(churned_in_horizon))
        .drop("cancellation_date")
    )


def drop_post_cancellation_addons(tables: Tables) -> Tables:
    """Filter out add-ons sold after a cancellation, since they cannot have affected it."""
    cancellations = tables.subscriptions.select("customer_id", "cancellation_date")
    is_late = (F.col("upsell_date") > F.col("cancellation_date")).eqNullSafe(True)
    valid_upsells = lookup(tables.upsells, cancellations, on=["customer_id"]).where(
        ~is_late
    )
    return Tables(lambda name: valid_upsells if name == "upsells" else tables[name])


def build_tenure_factors(as_of: date) -> Factors:
    """Build features for observation time, which an ever-churned model must control for."""
    months = f"greatest(datediff(DATE '{as_of}', start_date), 0) / 30"
    return {"tenure": [f"ln(1 + {months})", "start_date IS NULL"]}


def build_factors(examples: DataFrame) -> Factors:
    """Build the model's features as SQL expressions, grouped by business factor."""
    return {
        "price": [
            f"least(greatest(monthly_fee, 0), {rules.MAX_FEE}) / 10",
            "monthly_fee IS NULL",
        ],
        "contract_length": ["contract_length_months >= 36"],
        "installation_delay": [
            f"least(greatest(delay, 0), {rules.MAX_DELAY_DAYS}) / 10",
            f"delay > {rules.SLA_DAYS}",
            "delay IS NULL",
        ],
        "failed_first_visit": ["NOT first_time_success_flag"],
        "early_tickets": ["least(tickets_first_60d, 6)"],
        "no_addon": ["1 - has_upsell"],
        **build_target_encoded_factors(examples.where(~F.col("is_holdout"))),
    }


def build_target_encoded_factors(train_df: DataFrame) -> Factors:
    """Target-encode each categorical column as its smoothed churn rate minus the overall rate.

    Rare categories are kept, and unseen ones default to the overall rate. Categories are matched
    by hash, so no text from the data is ever interpolated into SQL.
    """
    buckets = {
        name: f"pmod(hash({name}), {CATEGORY_BUCKETS})" for name in CATEGORICAL_COLUMNS
    }
    counts = sorted(
        train_df.withColumns({name: F.expr(bucket) for name, bucket in buckets.items()})
        .unpivot("is_churned", list(CATEGORICAL_COLUMNS), "name", "bucket")
        .groupBy("name", "bucket")
        .agg(F.count("*").alias("customers"), F.sum("is_churned").alias("churned"))
        .collect()
    )
    base_rate = sum(row.churned for row in counts) / max(
        sum(row.customers for row in counts), 1
    )
    encodings: dict[str, list[str]] = defaultdict(lambda: ["0"] * CATEGORY_BUCKETS)
    for name, bucket, customers, churned in counts:
        excess_rate = (churned - base_rate * customers) / (
            customers + CATEGORY_PRIOR_CUSTOMERS
        )
        encodings[name][bucket] = f"{excess_rate:.9f}"
    return {
        name: [
            f"get(from_json('[{','.join(rates)}]', 'array<double>'), {buckets[name]})"
        ]
        for name, rates in encodings.items()
    }


def train(
    examples: DataFrame, factors: Factors, path: str | None = None
) -> PipelineModel:
    """Fit the model on the non-holdout examples and save it to `path`, if given."""
    features = {
        f"{name}__{i}": sql for name in factors for i, sql in enumerate(factors[name])
    }
    train_df = examples.where(~F.col("is_holdout"))
    labelled = train_df.withColumns(
        {"label": F.col("is_churned"), "weight": F.lit(1.0)}
    )
    return classifier.train(labelled, features, path)


def compute_reason_codes(
    examples: DataFrame, model: PipelineModel, min_prob: float, max_reasons: int
) -> DataFrame:
    """Return the top churn risk factors for active customers scoring at least `min_prob`.

    A factor's contribution is its log-odds term minus the mean of that term over all
    subscribers. For this linear model these are exact Shapley values. Tenure is excluded
    because it is not actionable.
    """
    features_df = classifier.add_features(
        model, classifier.predict(model, examples, "churn_prob")
    )
    log_odds = {}
    for feature, weight in classifier.weights(model).items():
        factor = feature.rpartition("__")[0]
        log_odds[factor] = log_odds.get(factor, 0) + weight * F.col(feature)
    log_odds.pop("tenure", None)
    baselines = features_df.agg(
        *[null_to_zero(F.avg(term)) for term in log_odds.values()]
    ).first()
    contributions = [
        F.struct(
            F.round(term - baseline, SCORE_DECIMAL_PLACES).alias("contribution"),
            F.lit(factor).alias("reason"),
        )
        for (factor, term), baseline in zip(log_odds.items(), baselines)
    ]
    top_factors = F.slice(
        F.sort_array(F.array(*contributions), asc=False), 1, max_reasons
    )
    return (
        features_df.where(
            (F.col("is_churned") == 0) & (F.col("churn_prob") >= min_prob)
        )
        .select(
            "customer_id",
            "churn_prob",
            F.posexplode(top_factors).alias("place", "factor"),
        )
        .where(F.col("factor.contribution") > 0)
        .select(
            "customer_id",
            "churn_prob",
            (F.col("place") + 1).alias("reason_rank"),
            "factor.reason",
            "factor.contribution",
        )
    )


def build_addon_interactions() -> Factors:
    """Build interaction features that let the add-on effect vary between customers."""
    conditions = [
        f"delay > {rules.SLA_DAYS}",
        "tickets_first_60d > 0",
        "contract_length_months >= 36",
    ]
    return {
        "addon_interaction": [
            f"has_upsell = 1 AND {condition}" for condition in conditions
        ]
    }


def estimate_addon_uplift(
    examples: DataFrame, model: PipelineModel, min_uplift: float, max_share: float
) -> DataFrame:
    """Predict each subscriber's churn probability without and with a paid add-on, all else equal.

    Add-ons were not randomly assigned, so the uplift is causal only to the extent that the other
    features control for confounding. Active customers without an add-on get an uplift_rank.
    Targets are those in the top `max_share` of that ranking with an uplift of at least `min_uplift`.
    """
    scored = examples.withColumn("owns_addon", F.col("has_upsell"))
    for name, treatment in (("churn_without_addon", 0), ("churn_with_addon", 1)):
        scored = classifier.predict(
            model, scored.withColumn("has_upsell", F.lit(treatment)), name
        )
    uplift = F.round(
        F.col("churn_without_addon") - F.col("churn_with_addon"), SCORE_DECIMAL_PLACES
    )
    is_eligible = (F.col("is_churned") == 0) & (F.col("owns_addon") == 0)
    scores = materialize(
        scored.select(
            "customer_id",
            F.col("owns_addon").alias("has_upsell"),
            "churn_without_addon",
            "churn_with_addon",
            uplift.alias("uplift"),
            F.when(is_eligible, -uplift).alias("priority"),
        )
    )
    max_rank = max_share * scores.where(all_not_null("priority")).count()
    rank = F.col("uplift_rank")
    return (
        number_rows(scores, ["priority", "customer_id"], "uplift_rank")
        .withColumn("uplift_rank", F.when(all_not_null("priority"), rank))
        .withColumn(
            "is_target", (rank <= max_rank).eqNullSafe(True) & (uplift >= min_uplift)
        )
        .drop("priority")
    )
