"""Test trained models for holdout accuracy and data leakage."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from churnledger import Tables
from churnledger.models import churn, segments
from churnledger.plans import learning
from churnledger.plans.churn import monthly_churn_snapshots
from churnledger.sources.store import Store
from tests.datasets import PRICE_RULES
from tests.support import (
    assert_same_rows,
    derive_tables,
    connect_duckdb,
    collect_sorted_rows,
    write_tables,
)

PREDICTIONS = {
    learning.churn_classifier: ("churn_prob", 1),
    learning.churn_reason_codes: ("contribution", np.inf),
    learning.addon_sales_targets: ("churn_with_addon", 1),
    learning.payment_failure_model: ("fail_prob", 1),
    learning.customer_segments: ("segment", 4),
    learning.revenue_forecast: ("forecast_revenue", np.inf),
    learning.predicted_customer_value: ("predicted_value", np.inf),
}

PAID_PAYMENTS_SQL = "(SELECT DISTINCT * FROM payments WHERE payment_status = 'paid')"


def auc(labels, scores):
    positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def assert_same_predictions(left, right, keys, column):
    left, right = (pdf.sort_values(keys) for pdf in (left, right))
    assert left[keys].values.tolist() == right[keys].values.tolist()
    assert list(left[column]) == pytest.approx(list(right[column]), abs=2e-6)


@pytest.mark.parametrize("job", PREDICTIONS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("folder", ["awkward_data", "empty_data"])
def test_predictions_stay_in_range_on_edge_case_data(spark, request, job, folder):
    column, upper_bound = PREDICTIONS[job]
    values = (
        job(spark, request.getfixturevalue(folder)).toPandas()[column].astype(float)
    )
    assert values.empty == (folder == "empty_data")
    assert np.isfinite(values).all() and values.between(0, upper_bound).all()


def test_churn_classifier(spark, sample_data, tmp_path):
    output_dir = str(tmp_path / "out")
    scored = learning.churn_classifier(
        spark, sample_data, output_dir=output_dir
    ).toPandas()
    subscribers = connect_duckdb(sample_data).sql(
        """SELECT customer_id, customer_id % 5 = 0, CAST(cancellation_date IS NOT NULL AS INT)
           FROM customers JOIN subscriptions USING (customer_id)"""
    )
    assert_same_rows(scored.iloc[:, :3].itertuples(index=False), subscribers.fetchall())

    holdout = scored[scored.is_holdout]
    metrics = Store(spark, output_dir).read("quality").first()
    assert metrics.auc == pytest.approx(auc(holdout.is_churned, holdout.churn_prob))
    assert metrics.auc >= 0.72
    assert holdout.churn_prob.mean() == pytest.approx(
        holdout.is_churned.mean(), abs=0.04
    )

    perturbed_dir = derive_tables(
        sample_data,
        tmp_path / "in",
        subscriptions="""SELECT * REPLACE ('cancelled' AS status,
            if(customer_id % 5 = 0, DATE '2025-01-01', cancellation_date + 9) AS cancellation_date)
            FROM subscriptions""",
        support_tickets="""SELECT t.* FROM support_tickets t JOIN customers USING (customer_id)
            WHERE created_date - signup_date BETWEEN 0 AND 60""",
    )
    rescored = learning.churn_classifier(spark, perturbed_dir).toPandas()
    assert_same_predictions(scored, rescored, ["customer_id"], "churn_prob")


def test_churn_classifier_handles_no_churned_customers(spark, small_book, tmp_path):
    active_sql = "FROM subscriptions WHERE cancellation_date IS NULL"
    folder = derive_tables(small_book, tmp_path, subscriptions=active_sql)
    scored_df = learning.churn_classifier(spark, folder)
    assert [0 <= row.churn_prob < 0.5 for row in scored_df.collect()] == [True] * 4


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write synthetic customers with 10% churn, or 60% with a late installation and no add-on."""
    rng = np.random.default_rng(0)
    start = date(2024, 1, 1)
    fee = Decimal("30.00")
    ids = range(6000)
    late_ids = {n for n in ids if n % 4 == 0}
    addon_ids = {n for n in ids if n % 3 == 0}
    churned_ids = {
        n for n in ids if rng.random() < (0.6 if n in late_ids - addon_ids else 0.1)
    }
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        customers=[(n, start, "Madrid", "55+", "Web", 24) for n in ids],
        subscriptions=[
            (n, n, start, fee, None, date(2025, 1, 1) if n in churned_ids else None)
            for n in ids
        ],
        installations=[
            (n, n, start, start, 20 if n in late_ids else 2, None, True) for n in ids
        ],
        upsells=[(n, n, "Indoor Camera", start, Decimal("4.99")) for n in addon_ids],
    )


def test_reason_codes_identify_known_churn_drivers(spark, planted, tmp_path):
    learning.churn_classifier(spark, planted, output_dir=str(tmp_path))
    model_path = Store(spark, str(tmp_path)).progress["model"]
    codes = learning.churn_reason_codes(
        spark, planted, model_path=model_path, min_prob=0.4
    ).toPandas()
    at_risk = connect_duckdb(planted).sql(
        """SELECT customer_id FROM subscriptions
           WHERE customer_id % 4 = 0 AND customer_id % 3 <> 0 AND cancellation_date IS NULL"""
    )
    reasons = codes.sort_values("reason_rank").groupby("customer_id").reason.agg(tuple)
    assert set(reasons.index) == {customer_id for (customer_id,) in at_risk.fetchall()}
    assert set(reasons) == {("installation_delay", "no_addon")}


def test_scores_match_saved_pipeline(spark, awkward_data, tmp_path):
    scored_df = learning.churn_classifier(spark, awkward_data, output_dir=str(tmp_path))
    model = PipelineModel.load(Store(spark, str(tmp_path)).progress["model"])
    predictions_df = model.transform(
        churn.build_examples(Tables.from_folder(spark, awkward_data))
    )
    expected = {row.customer_id: row.probability[1] for row in predictions_df.collect()}
    actual = dict(scored_df.select("customer_id", "churn_prob").collect())
    assert actual == pytest.approx(expected, abs=1e-6)


def test_uplift_recovers_known_treatment_effect(spark, planted):
    scores = learning.addon_sales_targets(spark, planted, max_share=0.1).toPandas()
    installed_late = scores.customer_id % 4 == 0
    assert len(scores) == 6000
    assert list(scores.uplift[installed_late]) == pytest.approx([0.5] * 1500, abs=0.06)
    assert list(scores.uplift[~installed_late]) == pytest.approx([0.0] * 4500, abs=0.03)
    assert scores.is_target.any() and not scores.has_upsell[scores.is_target].any()

    ranked = scores.dropna().sort_values("uplift_rank")
    assert list(ranked.uplift_rank) == list(range(1, len(ranked) + 1))
    assert ranked.uplift.is_monotonic_decreasing
    assert list(ranked.is_target) == list(ranked.uplift_rank <= 0.1 * len(ranked))


def test_targeting_ignores_post_churn_addons_and_zero_uplift_customers(
    spark, planted, tmp_path
):
    post_churn_upsells_sql = """FROM upsells UNION ALL
        SELECT 10000 + customer_id, customer_id, 'Indoor Camera', cancellation_date + 1, 4.99
        FROM subscriptions WHERE cancellation_date IS NOT NULL"""
    folder = derive_tables(planted, tmp_path, upsells=post_churn_upsells_sql)
    scores = learning.addon_sales_targets(spark, folder, max_share=1.0).toPandas()
    installed_late = scores.customer_id % 4 == 0
    assert list(scores.has_upsell == 1) == list(scores.customer_id % 3 == 0)
    assert list(scores.is_target) == list(installed_late & scores.uplift_rank.notna())


def test_reason_codes_attribute_churn_to_small_region_not_exposure_time(
    spark, tmp_path
):
    """Use synthetic customers in 150 equal-sized regions, only one of which has high churn."""
    rng, ids = np.random.default_rng(1), range(15_000)
    starts = [
        date(2022, 1, 1) + timedelta(int(day))
        for day in rng.integers(1400, size=len(ids))
    ]
    tenures = [
        timedelta(int(rng.exponential(300 if n % 150 == 7 else 3000))) for n in ids
    ]
    ends = [
        s + tenure if s + tenure < date(2026, 1, 1) else None
        for s, tenure in zip(starts, tenures)
    ]
    folder = write_tables(
        tmp_path,
        customers=[(n, starts[n], f"region {n % 150}", None, None, 24) for n in ids],
        subscriptions=[(n, n, starts[n], Decimal(30), None, ends[n]) for n in ids],
    )
    codes_df = learning.churn_reason_codes(spark, folder).select(
        "customer_id", "reason"
    )
    assert collect_sorted_rows(codes_df) == [
        (n, "region") for n in ids if n % 150 == 7 and not ends[n]
    ]


def test_models_score_after_session_uses_observation(spark, small_book, tmp_path):
    for _ in range(2):
        monthly_churn_snapshots(spark, small_book, output_dir=str(tmp_path))
    observation = Observation()
    spark.range(3).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}

    assert len(learning.churn_classifier(spark, small_book).collect()) == 6
    assert learning.churn_reason_codes(spark, small_book, min_prob=0).collect()
    assert len(learning.addon_sales_targets(spark, small_book).collect()) == 6
    scored_df = learning.payment_failure_model(
        spark, small_book, cutoff=date(2024, 3, 1)
    )
    assert len(scored_df.collect()) == 3


def test_payment_failure_model(spark, sample_data, tmp_path):
    output_dir = str(tmp_path / "out")
    scored = learning.payment_failure_model(
        spark, sample_data, output_dir=output_dir
    ).toPandas()
    charges = (
        connect_duckdb(sample_data)
        .sql(
            """SELECT DISTINCT payment_id, customer_id, (payment_status = 'failed')::INT, payment_date
           FROM payments WHERE payment_status IN ('paid', 'failed') AND customer_id IS NOT NULL
           AND payment_date >= DATE '2025-10-01'"""
        )
        .fetchall()
    )
    assert_same_rows(
        scored.iloc[:, :3].itertuples(index=False), [row[:3] for row in charges]
    )

    metrics = Store(spark, output_dir).read("quality").first()
    assert metrics.auc == pytest.approx(auc(scored.is_failed, scored.fail_prob))
    assert metrics.auc >= 0.63
    assert scored.fail_prob.mean() == pytest.approx(scored.is_failed.mean(), abs=0.015)

    outage_sql = """SELECT * REPLACE (if(payment_date >= DATE '2025-11-10' AND payment_status = 'paid',
        'failed', payment_status) AS payment_status) FROM payments"""
    perturbed_dir = derive_tables(sample_data, tmp_path / "in", payments=outage_sql)
    rescored = learning.payment_failure_model(spark, perturbed_dir).toPandas()
    ids_through_outage_start = [
        row[0] for row in charges if row[3] <= date(2025, 11, 10)
    ]
    before, after = (
        pdf[pdf.payment_id.isin(ids_through_outage_start)] for pdf in (scored, rescored)
    )
    assert_same_predictions(before, after, ["payment_id"], "fail_prob")


def test_customer_segments(spark, sample_data, tmp_path):
    result_df = learning.customer_segments(spark, sample_data, output_dir=str(tmp_path))
    features = connect_duckdb(sample_data).sql("""
        SELECT customer_id, monthly_fee::DOUBLE, least(greatest(installation_delay_days, 0), 30),
            least(count(DISTINCT ticket_id), 6), least(count(DISTINCT upsell_id), 2)
        FROM customers JOIN subscriptions USING (customer_id) JOIN installations USING (customer_id)
        LEFT JOIN support_tickets USING (customer_id) LEFT JOIN upsells USING (customer_id)
        WHERE monthly_fee IS NOT NULL AND installation_delay_days IS NOT NULL
        GROUP BY ALL
        """)
    assert_same_rows(result_df.drop("segment").collect(), features.fetchall())

    pdf = result_df.toPandas()
    points = pdf[list(segments.FEATURES)].to_numpy(float)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert distances[pdf.index, pdf.segment].sum() <= 0.6 * (points**2).sum()

    store = Store(spark, str(tmp_path))
    reassigned_df = segments.assign(
        result_df.drop("segment"), store.read("scaling"), store.read("centres")
    )
    assert collect_sorted_rows(reassigned_df) == collect_sorted_rows(result_df)
    sizes_df = store.read("profiles").select("segment", "customers")
    assert dict(sizes_df.collect()) == pdf.segment.value_counts().to_dict()


def test_revenue_forecast(spark, sample_data, tmp_path):
    forecast = learning.revenue_forecast(spark, sample_data).toPandas()
    actuals = connect_duckdb(sample_data).sql(
        f"""SELECT region, strftime(payment_date, '%Y-%m'), CAST(sum(r.amount) AS DOUBLE)
            FROM {PAID_PAYMENTS_SQL} r JOIN customers USING (customer_id)
            JOIN price_rules ON kind = 'region' AND label = region
            WHERE payment_date BETWEEN '2025-10-01' AND '2025-12-31' GROUP BY ALL"""
    )
    assert_same_rows(forecast.iloc[:, :3].itertuples(index=False), actuals.fetchall())
    errors = (forecast.forecast_revenue - forecast.actual_revenue).abs()
    assert errors.sum() <= 0.06 * forecast.actual_revenue.sum()

    history_sql = "FROM payments WHERE payment_date < '2025-10-01'"
    history_dir = derive_tables(sample_data, tmp_path, payments=history_sql)
    as_of_forecast = learning.revenue_forecast(spark, history_dir).toPandas()
    assert_same_predictions(
        forecast, as_of_forecast, ["region", "year_month"], "forecast_revenue"
    )


def test_constant_daily_revenue_forecast_scales_with_month_length(spark, tmp_path):
    cutoff = date(2025, 1, 31)
    booked_at = datetime(2025, 2, 1)
    folder = write_tables(
        tmp_path,
        customers="1,2024-01-01,Madrid,,,",
        payments=[
            (n, 1, cutoff - timedelta(n), Decimal(10), "paid", booked_at)
            for n in range(120)
        ],
        price_rules=PRICE_RULES,
    )
    forecast_df = learning.revenue_forecast(spark, folder, cutoff=cutoff, months=2)
    assert forecast_df.count() == 6
    assert collect_sorted_rows(forecast_df.where("forecast_revenue > 0")) == [
        ("Madrid", "2025-02", 0.0, 280.0),
        ("Madrid", "2025-03", 0.0, 310.0),
    ]


def test_predicted_customer_value(spark, sample_data, tmp_path):
    values = learning.predicted_customer_value(spark, sample_data).toPandas()
    actuals = connect_duckdb(sample_data).sql(
        f"""SELECT customer_id, CAST(coalesce(sum(amount)
                FILTER (payment_date - DATE '2025-06-30' BETWEEN 1 AND 180), 0) AS DOUBLE)
            FROM subscriptions LEFT JOIN {PAID_PAYMENTS_SQL} USING (customer_id)
            WHERE start_date <= '2025-06-30' AND coalesce(cancellation_date > '2025-06-30', true)
            GROUP BY ALL"""
    )
    assert_same_rows(values.iloc[:, :2].itertuples(index=False), actuals.fetchall())
    errors = (values.predicted_value - values.actual_value).abs()
    assert (errors <= 0.2 * values.actual_value).mean() >= 0.7
    capped_totals = values.clip(upper=1000).sum()
    assert capped_totals.predicted_value == pytest.approx(
        capped_totals.actual_value, rel=0.05
    )

    history_dir = derive_tables(
        sample_data,
        tmp_path,
        payments="FROM payments WHERE payment_date <= '2025-06-30'",
        upsells="FROM upsells WHERE upsell_date <= '2025-06-30'",
        subscriptions="""SELECT * REPLACE ('active' AS status,
            if(cancellation_date <= '2025-06-30', cancellation_date, NULL) AS cancellation_date)
            FROM subscriptions""",
    )
    as_of_values = learning.predicted_customer_value(spark, history_dir).toPandas()
    assert_same_predictions(values, as_of_values, ["customer_id"], "predicted_value")


def test_trial_uplift_ranks_holdout_by_observed_effect(spark, large_data, tmp_path):
    scored_df = learning.upsell_uplift_scores(
        spark, large_data, output_dir=str(tmp_path)
    )
    subscriber_count_sql = (
        "SELECT count(*) FROM customers JOIN subscriptions USING (customer_id)"
    )
    [(expected,)] = connect_duckdb(large_data).sql(subscriber_count_sql).fetchall()
    assert scored_df.where("abs(uplift) <= 1").count() == expected
    terciles = (
        Store(spark, str(tmp_path)).read("thirds").toPandas().sort_values("third")
    )
    assert terciles.customers.sum() >= 5000
    assert terciles.observed_effect.iloc[2] - terciles.observed_effect.iloc[0] >= 0.10
    assert terciles.predicted_effect.mean() == pytest.approx(
        terciles.observed_effect.mean(), abs=0.03
    )


def test_trial_uplift_does_not_leak_holdout_or_future_data(
    spark, awkward_data, tmp_path
):
    perturbed_dir = derive_tables(
        awkward_data,
        tmp_path,
        addon_offers="""SELECT * REPLACE (true AS accepted_flag,
            is_treated = (customer_id % 5 <> 0) AS is_treated) FROM addon_offers""",
        subscriptions="""SELECT * REPLACE ('cancelled' AS status,
            if(customer_id % 5 = 0, DATE '2025-07-01', cancellation_date) AS cancellation_date)
            FROM subscriptions""",
        upsells="""SELECT u.* FROM upsells u JOIN customers USING (customer_id)
            WHERE upsell_date - signup_date BETWEEN 0 AND 60""",
    )
    job = learning.upsell_uplift_scores
    scored, rescored = (
        job(spark, folder).toPandas() for folder in (awkward_data, perturbed_dir)
    )
    assert scored.uplift.between(-1, 1).all() and scored.uplift.nunique() > 1
    assert_same_predictions(scored, rescored, ["customer_id"], "uplift")


def test_trial_uplift_is_zero_without_trial_data(spark, small_book):
    scored_df = learning.upsell_uplift_scores(spark, small_book)
    assert [row.uplift for row in scored_df.collect()] == [0] * 6
