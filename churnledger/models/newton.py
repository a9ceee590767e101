"""Maximum likelihood estimation by Newton's method, for models with few coefficients."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from churnledger.operators.series import create_literal_df

log = logging.getLogger(__name__)


class Likelihood(NamedTuple):
    """A log-likelihood with its gradient and observed information matrix (negative Hessian)."""

    value: float
    gradient: np.ndarray
    information: np.ndarray


@dataclass(frozen=True)
class FitResult:
    """Estimated coefficients, with standard errors only if the fit converged."""

    terms: Sequence[str]
    coefficients: Sequence[float]
    std_errors: Sequence[float] | None
    iterations: int

    @property
    def converged(self) -> bool:
        """Whether a unique, finite maximum was reached."""
        return self.std_errors is not None

    def table(self, spark: SparkSession, **counts: int) -> DataFrame:
        """Return one row per term with its estimate, convergence status and the given counts."""
        estimates = zip(
            self.terms, self.coefficients, self.std_errors or [None] * len(self.terms)
        )
        fit_stats = (self.converged, self.iterations, *counts.values())
        schema = "term string, coefficient double, std_error double"
        schema += ", converged boolean, iterations int"
        return create_literal_df(
            spark,
            [(*estimate, *fit_stats) for estimate in estimates],
            schema + "".join(f", {name} bigint" for name in counts),
        )


def maximize(
    likelihood: Callable[[np.ndarray], Likelihood],
    terms: Sequence[str],
    max_iterations: int = 25,
    tolerance: float = 1e-7,
) -> FitResult:
    """Maximize a concave log-likelihood by Newton's method with step halving, starting at zero."""
    best_coefs = np.zeros(len(terms))
    best_value = -np.inf
    step = np.zeros(len(terms))
    for iteration in range(1, max_iterations + 1):
        with np.errstate(all="ignore"):
            trial = likelihood(best_coefs + step)
        is_finite = all(np.isfinite(part).all() for part in trial)
        if not is_finite or trial.value < best_value - 1e-10 * abs(best_value):
            step /= 2
            continue
        best_coefs = best_coefs + step
        best_value = trial.value
        step, _, rank, _ = np.linalg.lstsq(
            trial.information, trial.gradient, rcond=1e-12
        )
        if np.abs(step).max() >= tolerance:
            continue
        if rank < len(terms):
            break
        log.info(
            "the fit of %s converged in %d iterations", ", ".join(terms), iteration
        )
        std_errors = np.sqrt(np.diag(np.linalg.inv(trial.information)))
        return FitResult(
            terms, (best_coefs + step).tolist(), std_errors.tolist(), iteration
        )
    log.warning("the fit of %s found no unique finite maximum", ", ".join(terms))
    return FitResult(terms, best_coefs.tolist(), None, iteration)
