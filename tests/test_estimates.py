"""Test that sketch and bootstrap estimates stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from itertools import combinations

import numpy as np
import pytest

from churnledger.models.bootstrap import bootstrap_rate_interval
from churnledger.plans import learning, reports, revenue
from tests.support import derive_tables, connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def close(estimate, exact, size):
    return abs(estimate - exact) <= max(0.05 * size, 3)


def test_approx_paying_customers_within_tolerance(spark, folder):
    exact_query = connect_duckdb(folder).sql("""
        SELECT period, region, count(DISTINCT customer_id)
        FROM payments LEFT JOIN customers USING (customer_id),
            unnest([strftime(payment_date, '%Y-%m'), strftime(payment_date, '%Y'), 'all',
                    strftime(payment_date, '%Y-Q') || quarter(payment_date)]) AS periods(period)
        WHERE payment_status = 'paid' AND customer_id IS NOT NULL AND payment_date IS NOT NULL
        GROUP BY ALL
        """)
    exact = {
        (period, region): payers for period, region, payers in exact_query.fetchall()
    }
    estimates = revenue.approx_paying_customers(spark, folder).collect()
    assert len(estimates) == len(exact)
    for period, region, payers in estimates:
        assert payers >= 1 and close(
            payers, exact[period, region], exact[period, region]
        )


def test_estimates_ignore_duplicates_and_row_order(spark, large_data, tmp_path):
    deduplicate_sql = "SELECT DISTINCT * FROM payments ORDER BY hash(payment_id)"
    data_dirs = large_data, derive_tables(
        large_data, tmp_path, payments=deduplicate_sql
    )
    original, deduplicated = (
        collect_sorted_rows(revenue.approx_paying_customers(spark, data_dir))
        for data_dir in data_dirs
    )
    assert original == deduplicated


def test_approx_payer_retention_within_tolerance(spark, folder):
    exact_query = connect_duckdb(folder).sql("""
        SELECT strftime(payment_date, '%Y-%m'), list(customer_id) FROM payments
        WHERE payment_status = 'paid' AND customer_id IS NOT NULL AND payment_date IS NOT NULL
        GROUP BY ALL
        """)
    payers_by_month = {month: set(ids) for month, ids in exact_query.fetchall()}
    estimates = collect_sorted_rows(revenue.approx_payer_retention(spark, folder))
    assert [row[:2] for row in estimates] == list(
        combinations(sorted(payers_by_month), 2)
    )
    for from_month, to_month, size, retained in estimates:
        from_payers = payers_by_month[from_month]
        to_payers = payers_by_month[to_month]
        assert close(size, len(from_payers), len(from_payers)) and 0 <= retained <= size
        assert close(
            retained,
            len(from_payers & to_payers),
            max(len(from_payers), len(to_payers)),
        )


def test_approx_amount_quantiles_within_rank_error(spark, folder):
    exact_query = connect_duckdb(folder).sql("""
        SELECT strftime(payment_date, '%Y-%m'), list(CAST(amount AS DOUBLE) ORDER BY amount)
        FROM (SELECT DISTINCT * FROM payments)
        WHERE payment_status = 'paid' AND payment_date IS NOT NULL AND amount IS NOT NULL
        GROUP BY ALL
        """)
    amounts_by_month = dict(exact_query.fetchall())
    estimates = revenue.approx_amount_quantiles(spark, folder).collect()
    assert len(estimates) == 6 * len(amounts_by_month)
    for month, percentile, size, amount in estimates:
        lower_rank = bisect_left(amounts_by_month[month], amount)
        upper_rank = bisect_right(amounts_by_month[month], amount)
        assert size == len(amounts_by_month[month]) and lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.005) * size + 1
        assert upper_rank >= (percentile / 100 - 0.005) * size - 1


def test_churn_intervals_are_deterministic_and_match_normal_approximation(
    spark, folder
):
    intervals = collect_sorted_rows(learning.bootstrap_churn_intervals(spark, folder))
    assert intervals == collect_sorted_rows(
        learning.bootstrap_churn_intervals(spark, folder)
    )
    matrix = collect_sorted_rows(reports.churn_driver_matrix(spark, folder))
    assert [row[:4] for row in intervals] == [row[:4] for row in matrix]
    for (*_, size, rate, low, high), (*_, percent) in zip(intervals, matrix):
        assert 0 <= low <= rate <= high <= 1 and rate == pytest.approx(
            percent / 100, abs=1e-4
        )
        std_error = math.sqrt(rate * (1 - rate) / size)
        if 10 <= rate * size <= size - 10:
            normal_interval = rate - 1.96 * std_error, rate + 1.96 * std_error
            assert (low, high) == pytest.approx(
                normal_interval, abs=0.6 * std_error + 1 / size
            )


def test_binomial_bootstrap_matches_row_level_resampling():
    outcomes = np.arange(400) < 30
    rates = np.random.default_rng(1).choice(outcomes, (10_000, 400)).mean(axis=1)
    expected = np.percentile(rates, [2.5, 97.5])
    assert bootstrap_rate_interval(400, 30, 10_000, seed=0) == pytest.approx(
        expected, abs=1.01 / 400
    )
