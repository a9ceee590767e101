"""Bootstrap confidence intervals for churn rates."""

import numpy as np
from pyspark.sql import DataFrame

from churnledger.functions.terms import delay_bucket
from churnledger.operators.churn import FLAG_COLUMNS, count_churn
from churnledger.operators.customers import build_subscribers
from churnledger.operators.series import create_literal_df
from churnledger.sources.tables import Tables


def compute_churn_intervals(
    tables: Tables, n_resamples: int = 10_000, seed: int = 0
) -> DataFrame:
    """Compute 95% percentile intervals for each churn driver matrix group (at most twelve)."""
    installed = build_subscribers(tables, FLAG_COLUMNS, installed=True)
    rows = [
        (
            *group,
            size,
            churned / size,
            *bootstrap_rate_interval(size, churned, n_resamples, seed),
        )
        for *group, size, churned in count_churn(
            installed, *FLAG_COLUMNS, delay_bucket()
        ).collect()
    ]
    schema = (
        "has_ticket int, has_upsell int, delay_bucket string, customers bigint, "
        "churn_rate double, ci_low double, ci_high double"
    )
    return create_literal_df(installed.sparkSession, sorted(rows), schema)


def bootstrap_rate_interval(
    size: int, successes: int, n_resamples: int, seed: int
) -> tuple[float, float]:
    """Return the 2.5th and 97.5th bootstrap percentiles of the rate successes / size.

    The success count in `size` draws with replacement is exactly binomial, so one binomial draw
    replaces a full resample, and the customers are read once instead of once per resample.
    """
    rate = successes / size
    rates = (
        np.random.default_rng([seed, size, successes]).binomial(size, rate, n_resamples)
        / size
    )
    low, high = np.percentile(rates, [2.5, 97.5]).tolist()
    return min(low, rate), max(high, rate)
