"""Jobs for model training and scoring."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.models import (
    bootstrap,
    churn,
    classifier,
    customer_value,
    forecast,
    outlook,
    payment_failure,
    regressions,
    segments,
    uplift,
)
from churnledger.operators.pricing import PriceList
from churnledger.operators.quality import evaluate_scores
from churnledger.sources.store import Store
from churnledger.sources.tables import Tables
from churnledger.sources.workspace import materialize


def refit_churn_scorecard(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Refit the scorecard weights on observed cancellations.

    The saved `weights` table records whether the fit converged. Use
    `regressions.load_fitted_scorecard` to load it as a scorecard for the scoring jobs.
    """
    store = Store(spark, output_dir)
    store.commit(
        {"weights": regressions.refit_scorecard(Tables.from_folder(spark, data_dir))}
    )
    return store.read("weights").select("term", "coefficient", "std_error", "customers")


def fit_ticket_count_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    window_end: date = rules.WINDOW_END,
) -> DataFrame:
    """Estimate the effect of delays and failed first visits on early ticket counts.

    The saved `weights` table also includes standard errors and convergence status.
    """
    tables = Tables.from_folder(spark, data_dir)
    store = Store(spark, output_dir)
    store.commit({"weights": regressions.fit_ticket_counts(tables, window_end)})
    return store.read("weights").select(
        "term", "coefficient", "rate_ratio", "customers"
    )


def fit_churn_hazards(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    window_end: date = rules.WINDOW_END,
) -> DataFrame:
    """Estimate the effect of delay, price and contract length on the churn hazard rate.

    The saved `weights` table also includes standard errors and convergence status.
    """
    tables = Tables.from_folder(spark, data_dir)
    store = Store(spark, output_dir)
    store.commit({"weights": regressions.fit_churn_hazards(tables, window_end)})
    columns = ["term", "coefficient", "hazard_ratio", "customers", "events"]
    return store.read("weights").select(*columns)


def bootstrap_churn_intervals(
    spark: SparkSession, data_dir: str, *, resamples: int = 10_000, seed: int = 0
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the rates in the churn driver matrix."""
    return bootstrap.compute_churn_intervals(
        Tables.from_folder(spark, data_dir), resamples, seed
    )


def payment_state_outlook(
    spark: SparkSession,
    data_dir: str,
    *,
    window_end: date = rules.WINDOW_END,
    months: int = 12,
) -> DataFrame:
    """Forecast cancellation probability from the current month's payment state."""
    tables = Tables.from_folder(spark, data_dir)
    transitions = outlook.count_monthly_transitions(
        tables.subscriptions, tables.payments, window_end
    )
    return outlook.forecast_cancellation_probability(transitions, months)


def churn_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = rules.WINDOW_END,
) -> DataFrame:
    """Train and save a churn model, then score every subscriber with the saved model.

    Holdout evaluation metrics are written to the store's `quality` table.
    """
    store = Store(spark, output_dir)
    examples = materialize(churn.build_examples(Tables.from_folder(spark, data_dir)))
    path = _model_path(store)
    model = churn.train(
        examples,
        churn.build_tenure_factors(as_of) | churn.build_factors(examples),
        path,
    )
    predictions = classifier.predict(model, examples, "churn_prob")
    holdout_df = predictions.where("is_holdout")
    metrics = evaluate_scores(holdout_df, F.col("churn_prob"), F.col("is_churned") == 1)
    store.commit({"quality": metrics}, model=path)
    return predictions.select("customer_id", "is_holdout", "is_churned", "churn_prob")


def churn_reason_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = rules.WINDOW_END,
    horizon_days: int = 365,
    min_prob: float = 0.3,
    reasons: int = 3,
    model_path: str | None = None,
) -> DataFrame:
    """Return the features that most increase each active at-risk customer's churn score.

    The score is the probability of cancelling within `horizon_days` of the subscription start,
    unless `model_path` points to a model saved by `churn_classifier`.
    """
    tables = Tables.from_folder(spark, data_dir)
    examples = materialize(churn.build_examples(tables))
    if model_path:
        model = PipelineModel.load(model_path)
    else:
        labelled_df = materialize(
            churn.label_within_horizon(examples, tables, as_of, horizon_days)
        )
        model = churn.train(labelled_df, churn.build_factors(labelled_df))
    return churn.compute_reason_codes(examples, model, min_prob, reasons)


def upsell_uplift_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    window_end: date = rules.WINDOW_END,
    follow_days: int = 180,
) -> DataFrame:
    """Estimate each subscriber's churn reduction from an offer, using the randomised trial.

    Saves the model and writes its holdout evaluation by tercile to the store's `thirds` table.
    """
    tables = Tables.from_folder(spark, data_dir)
    store = Store(spark, output_dir)
    features = materialize(uplift.build_subscriber_features(tables))
    path = _model_path(store)
    trial_outcomes = materialize(
        uplift.get_trial_outcomes(tables, window_end, follow_days)
    )
    scores = materialize(
        uplift.predict(uplift.train(features, trial_outcomes, path), features)
    )
    store.commit(
        {"thirds": uplift.evaluate_holdout_terciles(scores, trial_outcomes)}, model=path
    )
    return scores


def addon_sales_targets(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = rules.WINDOW_END,
    min_uplift: float = 0.05,
    max_share: float = rules.ADDON_OFFER_RATE,
) -> DataFrame:
    """Estimate each subscriber's churn reduction from a paid add-on, using historical sales.

    Eligible subscribers are ranked by uplift. The top `max_share` fraction are targeted, provided
    their churn probability would fall by at least `min_uplift`.
    """
    tables = churn.drop_post_cancellation_addons(Tables.from_folder(spark, data_dir))
    examples = materialize(churn.build_examples(tables))
    features = (
        churn.build_tenure_factors(as_of)
        | churn.build_factors(examples)
        | churn.build_addon_interactions()
    )
    return churn.estimate_addon_uplift(
        examples, churn.train(examples, features), min_uplift, max_share
    )


def payment_failure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: date = date(2025, 10, 1),
) -> DataFrame:
    """Train a payment failure model on charges before `cutoff` and score those on or after it.

    Saves the model and writes metrics for the scored period to the store's `quality` table.
    """
    store = Store(spark, output_dir)
    payments = Tables.from_folder(spark, data_dir).payments
    path = _model_path(store)
    daily_features = materialize(payment_failure.build_daily_account_features(payments))
    model = payment_failure.train(daily_features, cutoff, path)
    predictions = materialize(
        payment_failure.score(payments, daily_features, model, cutoff)
    )
    metrics = evaluate_scores(predictions, F.col("fail_prob"), F.col("is_failed") == 1)
    store.commit({"quality": metrics}, model=path)
    return predictions.select("payment_id", "customer_id", "is_failed", "fail_prob")


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    count: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers by price, installation delay, support load and add-ons.

    Saves the segment `profiles`, plus the `scaling` and `centres` tables that `segments.assign`
    needs to assign new customers to segments.
    """
    features = materialize(segments.features(Tables.from_folder(spark, data_dir)))
    scaling = segments.fit_scaling(features)
    centroids = segments.fit_centroids(features, scaling, count, seed)
    assignments = segments.assign(features, scaling, centroids)
    model_tables = {
        "scaling": scaling,
        "centres": centroids,
        "profiles": segments.summarize_segments(assignments),
    }
    Store(spark, output_dir).commit(model_tables)
    return assignments


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2025, 9, 30),
    months: int = 3,
) -> DataFrame:
    """Forecast each region's paid revenue from payments through `cutoff`, alongside actuals."""
    tables = Tables.from_folder(spark, data_dir)
    return forecast.forecast_regional_revenue(
        tables, PriceList(tables.price_rules), cutoff, months
    )


def predicted_customer_value(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: date = date(2025, 6, 30),
    horizon_days: int = 180,
) -> DataFrame:
    """Predict revenue per subscriber from features as of `cutoff`, and save the model."""
    tables = Tables.from_folder(spark, data_dir)
    store = Store(spark, output_dir)
    accounts = materialize(
        customer_value.build_account_snapshot(tables, cutoff, horizon_days)
    )
    model = customer_value.fit(accounts)
    store.commit({"model": model}, cutoff=cutoff.isoformat())
    return customer_value.predict(accounts, model, horizon_days)


def _model_path(store: Store) -> str:
    """Return a new model path in the store. It becomes current once recorded in a commit."""
    return f"{store.root}/{store.new_part('model')}"
