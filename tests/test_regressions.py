"""Test fitted coefficients against the likelihood equations, evaluated on customer-level data."""

import numpy as np
import pytest

from churnledger.models import regressions
from churnledger.plans import learning, risk
from churnledger.sources.store import Store
from tests.support import derive_tables, connect_duckdb, collect_sorted_rows

CUSTOMER_FEATURES_SQL = """
    SELECT *, least(greatest(installation_delay_days, 0), 30) AS delay,
        (SELECT count(DISTINCT ticket_id) FROM support_tickets t
         WHERE t.customer_id = c.customer_id AND created_date - signup_date BETWEEN 0 AND 60)
            AS tickets,
        (SELECT sum(upsell_monthly_fee) FROM (SELECT DISTINCT * FROM upsells) u
         WHERE u.customer_id = c.customer_id) AS fees
    FROM customers c
    JOIN installations USING (customer_id)
    LEFT JOIN subscriptions USING (customer_id)
    WHERE installation_delay_days IS NOT NULL
"""

FIT_JOBS = [
    learning.refit_churn_scorecard,
    learning.fit_ticket_count_model,
    learning.fit_churn_hazards,
]


@pytest.fixture(params=["sample_data", "awkward_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_matrix(folder, columns, condition):
    rows = (
        connect_duckdb(folder)
        .sql(f"SELECT {columns} FROM ({CUSTOMER_FEATURES_SQL}) WHERE {condition}")
        .fetchall()
    )
    return np.array(rows, dtype=float)


def get_estimates(df, *terms):
    return df.toPandas().set_index("term").loc[list(terms)]


def test_scorecard_coefficients_maximize_likelihood(spark, folder):
    terms = "1, delay / 10, least(tickets / 3, 2), delay > 7, (fees > 0) IS NOT TRUE"
    data = load_matrix(
        folder, f"{terms}, cancellation_date IS NOT NULL", "subscription_id IS NOT NULL"
    )
    design, churned = data[:, :-1], data[:, -1]
    fit = learning.refit_churn_scorecard(spark, folder)
    fit = get_estimates(fit, "intercept", "delay", "tickets", "over_sla", "no_upsell")

    churn_prob = 1 / (1 + np.exp(-design @ fit.coefficient))
    fisher_information = design.T * (churn_prob * (1 - churn_prob)) @ design
    assert design.T @ (churned - churn_prob) == pytest.approx(0, abs=1e-7)
    assert list(fit.std_error) == pytest.approx(
        np.diag(np.linalg.inv(fisher_information)) ** 0.5
    )
    assert set(fit.customers) == {len(data)}


def test_ticket_count_coefficients_maximize_likelihood(spark, folder):
    condition = (
        "signup_date <= DATE '2025-11-01' AND first_time_success_flag IS NOT NULL"
    )
    data = load_matrix(
        folder, "1, delay / 12, NOT first_time_success_flag, tickets", condition
    )
    design, tickets = data[:, :-1], data[:, -1]
    fit = learning.fit_ticket_count_model(spark, folder)
    fit = get_estimates(fit, "intercept", "delay", "first_time_failed")

    assert design.T @ (tickets - np.exp(design @ fit.coefficient)) == pytest.approx(
        0, abs=1e-7
    )
    assert list(fit.rate_ratio) == pytest.approx(list(np.exp(fit.coefficient)))
    assert set(fit.customers) == {len(data)}


def test_hazard_coefficients_maximize_partial_likelihood(spark, folder):
    data = load_matrix(
        folder,
        """delay / 10, monthly_fee / 10, contract_length_months >= 36,
           least(cancellation_date, DATE '2025-12-31') - start_date AS days,
           (cancellation_date <= DATE '2025-12-31') IS TRUE""",
        "days >= 0 AND monthly_fee IS NOT NULL AND contract_length_months IS NOT NULL",
    )
    design = data[:, :3]
    days = data[:, 3]
    churned = data[:, 4] == 1
    fit = get_estimates(
        learning.fit_churn_hazards(spark, folder), "delay", "fee", "long_contract"
    )

    hazard = np.exp(design @ fit.coefficient)
    expected = sum(
        np.average(design, axis=0, weights=hazard * (days >= t)) for t in days[churned]
    )
    assert design[churned].sum(axis=0) - expected == pytest.approx(0, abs=1e-7)
    assert set(zip(fit.customers, fit.events)) == {(len(data), churned.sum())}


def test_scoring_jobs_use_saved_weights(spark, sample_data, tmp_path):
    learning.refit_churn_scorecard(spark, sample_data, output_dir=str(tmp_path))
    scorecard = regressions.load_fitted_scorecard(
        Store(spark, str(tmp_path)).read("weights")
    )
    bands = risk.scorecard_calibration(spark, sample_data, card=scorecard).toPandas()
    assert bands.mean_score @ bands.customers == pytest.approx(
        bands.churned.sum(), abs=0.01
    )

    scored_df = risk.churn_risk_score(spark, sample_data, weights_dir=str(tmp_path))
    assert collect_sorted_rows(scored_df) == collect_sorted_rows(
        risk.churn_risk_score(spark, sample_data, card=scorecard)
    )


@pytest.fixture
def separable(small_book, tmp_path):
    """Write a dataset with perfect separation.

    Only the customer with the longest installation delay cancels or raises a ticket.
    """
    return derive_tables(
        small_book,
        tmp_path / "in",
        subscriptions="""SELECT * REPLACE (if(customer_id = 6, start_date + 40, NULL)
            AS cancellation_date) FROM subscriptions""",
        support_tickets="""SELECT * REPLACE (6::BIGINT AS customer_id,
            DATE '2024-06-10' AS created_date) FROM support_tickets""",
    )


@pytest.mark.parametrize("job", FIT_JOBS)
@pytest.mark.parametrize("too_little", ["empty_data", "separable"])
def test_fit_reports_non_convergence_on_degenerate_data(
    spark, tmp_path, request, job, too_little
):
    job(spark, request.getfixturevalue(too_little), output_dir=str(tmp_path))
    weights_df = Store(spark, str(tmp_path)).read("weights")
    assert {(row.converged, row.std_error) for row in weights_df.collect()} == {
        (False, None)
    }
    with pytest.raises(ValueError, match="did not converge"):
        regressions.load_fitted_scorecard(weights_df)
