"""Unpenalized logistic, Poisson and Cox regressions with interpretable coefficients.

Each returns one row per term, including whether the fit converged.
"""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.numbers import clamp, flag, total
from churnledger.functions.scores import DEFAULT_SCORECARD, Scorecard
from churnledger.functions.terms import all_not_null, is_churned
from churnledger.models.newton import Likelihood, maximize
from churnledger.operators.customers import build_subscribers, with_early_tickets
from churnledger.operators.retention import with_tenure
from churnledger.operators.risk import score_subscribers
from churnledger.sources.tables import Tables
from churnledger.sources.workspace import materialize

DELAY_COLUMN = "installation_delay_days"


def refit_scorecard(
    tables: Tables, scorecard: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Fit a logistic regression of observed churn on the scorecard's terms."""
    cohort = score_subscribers(tables, scorecard)
    terms = scorecard.terms()
    design, customers, churned = _aggregate_by_covariates(
        cohort, terms, flag(is_churned())
    )

    def likelihood(weights: np.ndarray) -> Likelihood:
        log_odds = design @ weights
        churn_prob = 1 / (1 + np.exp(-log_odds))
        return Likelihood(
            churned @ log_odds - customers @ np.logaddexp(0, log_odds),
            design.T @ (churned - customers * churn_prob),
            design.T * (customers * churn_prob * (1 - churn_prob)) @ design,
        )

    fit = maximize(likelihood, list(terms))
    return fit.table(cohort.sparkSession, customers=int(customers.sum()))


def load_fitted_scorecard(
    weights: DataFrame, scorecard: Scorecard = DEFAULT_SCORECARD
) -> Scorecard:
    """Return a copy of the scorecard with the weights fitted by `refit_scorecard`."""
    rows = weights.collect()
    if not all(row.converged for row in rows):
        raise ValueError("these weights come from a fit that did not converge")
    return replace(scorecard, **{row.term: row.coefficient for row in rows})


def fit_ticket_counts(tables: Tables, window_end: date = rules.WINDOW_END) -> DataFrame:
    """Fit a Poisson regression of early tickets on installation delay and first-visit failure."""
    last_signup = window_end - timedelta(days=rules.TICKET_DAYS)
    fully_observed = tables.customers.where(F.col("signup_date") <= last_signup)
    cohort = with_early_tickets(fully_observed, tables.support_tickets).join(
        tables.installations.where(
            all_not_null(DELAY_COLUMN, "first_time_success_flag")
        ),
        "customer_id",
    )
    terms = {
        "intercept": F.lit(1.0),
        "delay": _clamp_delay() / 12,
        "first_time_failed": flag(~F.col("first_time_success_flag")),
    }
    design, customers, tickets = _aggregate_by_covariates(
        cohort, terms, F.col("tickets_first_60d")
    )

    def likelihood(weights: np.ndarray) -> Likelihood:
        log_rate = design @ weights
        expected = customers * np.exp(log_rate)
        return Likelihood(
            tickets @ log_rate - expected.sum(),
            design.T @ (tickets - expected),
            design.T * expected @ design,
        )

    fit = maximize(likelihood, list(terms))
    estimates = fit.table(cohort.sparkSession, customers=int(customers.sum()))
    return estimates.withColumn("rate_ratio", F.exp("coefficient"))


def _aggregate_by_covariates(
    df: DataFrame, terms: Mapping[str, Column], outcome: Column
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct covariate patterns, with the row count and outcome sum of each.

    The terms are bounded whole days, counts and flags, giving a few hundred cells at any scale.
    """
    grouped = df.groupBy(
        *[term.cast("double").alias(name) for name, term in terms.items()]
    )
    rows = sorted(grouped.agg(F.count("*"), F.sum(outcome)).collect())
    cells = np.array(rows, dtype=float).reshape(-1, len(terms) + 2)
    return cells[:, :-2], cells[:, -2], cells[:, -1]


def fit_churn_hazards(tables: Tables, window_end: date = rules.WINDOW_END) -> DataFrame:
    """Fit a Cox regression (Breslow ties) of cancellation on delay, fee and contract length."""
    terms = {
        "delay": _clamp_delay() / 10,
        "fee": F.col("monthly_fee").cast("double") / 10,
        "long_contract": (F.col("contract_length_months") >= 36).cast("double"),
    }
    cells = materialize(
        with_tenure(build_subscribers(tables, installed=True), window_end)
        .withColumns(terms)
        .where(all_not_null(*terms))
        .groupBy("tenure_days", *terms)
        .agg(F.count("*").alias("customers"), F.count_if("is_event").alias("events"))
    )
    mean_exprs = [F.coalesce(F.avg(name), F.lit(0.0)) for name in terms]
    customers, events, *means = cells.agg(
        total("customers"), total("events"), *mean_exprs
    ).first()

    # Centring prevents overflow in the exponentials without changing the coefficients.
    centred = cells.withColumns(
        {name: F.col(name) - mean for name, mean in zip(terms, means)}
    )
    fit = maximize(partial(_partial_likelihood, centred, list(terms)), list(terms))
    estimates = fit.table(cells.sparkSession, customers=customers, events=events)
    return estimates.withColumn("hazard_ratio", F.exp("coefficient"))


def _partial_likelihood(
    cells: DataFrame, terms: list[str], weights: np.ndarray
) -> Likelihood:
    """Evaluate the Cox partial likelihood in one pass, collecting only one row per tenure day."""
    hazard = F.exp(
        sum(F.col(term) * weight for term, weight in zip(terms, weights.tolist()))
    )
    summands = [
        "events",
        *[f"events * {term}" for term in terms],
        "risk",
        *[f"risk * {term}" for term in terms],
        *[f"risk * {left} * {right}" for left in terms for right in terms],
    ]
    daily_rows = (
        cells.withColumn("risk", F.col("customers") * hazard)
        .groupBy("tenure_days")
        .agg(*[F.expr(f"sum({summand})") for summand in summands])
        .collect()
    )
    sums = np.array(sorted(daily_rows, reverse=True), dtype=float).reshape(
        -1, len(summands) + 1
    )

    # Rows are sorted by descending tenure, so a cumulative sum covers each day's risk set.
    n_terms = len(terms)
    events = sums[:, 1]
    event_terms = sums[:, 2 : n_terms + 2].sum(axis=0)
    at_risk = sums[:, n_terms + 2 :].cumsum(axis=0)
    mean = at_risk[:, 1 : n_terms + 1] / at_risk[:, :1]
    second_moment = at_risk[:, n_terms + 1 :] / at_risk[:, :1]
    return Likelihood(
        event_terms @ weights - events @ np.log(at_risk[:, 0]),
        event_terms - events @ mean,
        (events @ second_moment).reshape(n_terms, n_terms) - mean.T * events @ mean,
    )


def _clamp_delay() -> Column:
    return clamp(F.col(DELAY_COLUMN), 0, rules.MAX_DELAY_DAYS)
