"""Test the capacity and error bounds of payment failure summaries against exact counts."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations_with_replacement, groupby

import pytest
from pyspark.sql import functions as F

from churnledger import Tables
from churnledger.operators import heavy_hitters
from churnledger.plans.billing import approx_top_failing_accounts
from churnledger.sources.store import Store
from churnledger.sources.workspace import materialize
from tests.support import connect_duckdb, write_tables

EXACT_COUNTS_SQL = """SELECT strftime(payment_date, '%Y-%m'), customer_id, count(DISTINCT payment_id)
    FROM payments WHERE payment_status = 'failed' AND customer_id IS NOT NULL
    AND payment_date IS NOT NULL GROUP BY ALL"""


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    """Write synthetic failed payments: a long tail, plus persistent and per-month heavy hitters."""
    rng = random.Random(1)
    failures = [
        (
            rng.choice([int(rng.paretovariate(0.5)), 1000 * month + rng.randrange(40)]),
            month,
        )
        for month in rng.choices([1, 2, 3, 5, 6, 7, 8, 12], k=12_000)
    ]
    booked_at = datetime(2026, 1, 1)
    rows = [
        (n, c, date(2025, m, 9), None, "failed", booked_at)
        for n, (c, m) in enumerate(failures)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), payments=rows + rows[:3000])


def exact_counts(data_dir):
    counts = defaultdict(Counter)
    for month, customer_id, failures in (
        connect_duckdb(data_dir).sql(EXACT_COUNTS_SQL).fetchall()
    ):
        counts[month][customer_id] = failures
    return counts


@pytest.mark.parametrize(
    "data, capacity",
    [("crowded_data", 30), ("awkward_data", 10_000), ("empty_data", 10_000)],
)
def test_estimates_within_error_bound_for_every_month_range(
    spark, request, tmp_path, data, capacity
):
    input_dir = request.getfixturevalue(data)
    output_dir = str(tmp_path)
    result_df = approx_top_failing_accounts(
        spark, input_dir, output_dir=output_dir, capacity=capacity
    )
    rows = sorted(result_df.collect(), key=lambda row: row[:3])
    counts = exact_counts(input_dir)
    month_ranges = combinations_with_replacement(sorted(counts), 2)
    assert [row[:3] for row in rows] == [
        (*month_range, rank) for month_range in month_ranges for rank in range(1, 21)
    ]
    summaries = Store(spark, output_dir).read("failure_summaries").collect()
    assert all(len(summary.accounts) <= capacity for summary in summaries)

    for (start_month, end_month), ranked_rows in groupby(rows, key=lambda row: row[:2]):
        exact = sum(
            (counts[month] for month in counts if start_month <= month <= end_month),
            Counter(),
        )
        ranked_rows = list(ranked_rows)
        estimates = {
            row.customer_id: row.failures
            for row in ranked_rows
            if row.customer_id is not None
        }
        expected_order = sorted(
            estimates, key=lambda customer_id: (-estimates[customer_id], customer_id)
        )
        assert [
            row.customer_id for row in ranked_rows[: len(estimates)]
        ] == expected_order
        assert {row.failures_total for row in ranked_rows} == {exact.total()}
        error_bound = exact.total() / (capacity + 1)
        assert all(
            1 <= estimate <= exact[c] <= estimate + error_bound
            for c, estimate in estimates.items()
        )
        min_estimate = ranked_rows[-1].failures or 0
        assert all(
            exact[c] <= min_estimate + error_bound
            for c in exact.keys() - estimates.keys()
        )


def test_repeated_merges_preserve_capacity_and_error_bound(spark, crowded_data):
    monthly_df = heavy_hitters.summarize_monthly_failures(
        Tables.from_folder(spark, crowded_data).payments, 30
    )
    monthly_df = monthly_df.withColumn("quarter", F.expr("month div 3"))
    quarterly_df = materialize(heavy_hitters.merge_summaries(monthly_df, "quarter", 30))
    [yearly_summary] = heavy_hitters.merge_summaries(
        quarterly_df.withColumn("year", F.lit(1)), "year", 30
    ).collect()
    exact = sum(exact_counts(crowded_data).values(), Counter())
    estimates = Counter(
        {account.customer_id: account.failures for account in yearly_summary.accounts}
    )
    assert len(estimates) == 30 and yearly_summary.failures_total == exact.total()
    assert all(0 <= exact[c] - estimates[c] <= exact.total() / 31 for c in exact)
