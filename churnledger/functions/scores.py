"""Fixed scoring formulas for installations and churn."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from churnledger import rules
from churnledger.functions.numbers import clamp, logistic

SCORE_DECIMAL_PLACES = 6


def first_visit_success_probability(delay: Column) -> Column:
    """Return the probability that an installation succeeds on the first visit."""
    return clamp(0.95 - delay / 60, 0.75, 0.97)


def early_ticket_probability(
    delay: Column, first_visit_ok: Column, base_rate: float = rules.EARLY_TICKET_RATE
) -> Column:
    """Return the probability that an installation is followed by an early support ticket."""
    return clamp(
        base_rate + delay / 80 + 0.18 * (~first_visit_ok).cast("int"), 0.05, 0.75
    )


def early_ticket_intensity(delay: Column) -> Column:
    """Return the expected number of early tickets for a customer who raises at least one."""
    return 1 + delay / 12


@dataclass(frozen=True)
class Scorecard:
    """A logistic churn model with five coefficients, an SLA threshold and a ticket window."""

    intercept: float = -2.1
    delay: float = 0.75
    tickets: float = 0.55
    over_sla: float = 0.35
    no_upsell: float = 0.20
    sla_days: int = rules.SLA_DAYS
    ticket_days: int = rules.TICKET_DAYS

    def terms(self, delay: Column | None = None) -> dict[str, Column]:
        """Return each coefficient's feature, using `operators.risk.build_risk_features` columns.

        `delay` overrides the recorded installation delay for what-if analysis.
        """
        delay = F.col("installation_delay_days") if delay is None else delay
        return {
            "intercept": F.lit(1.0),
            "delay": clamp(delay / 10, 0.0, 3.0),
            "tickets": clamp(F.col("tickets_first_60d") / 3, 0.0, 2.0),
            "over_sla": (delay > self.sla_days).cast("double"),
            "no_upsell": 1.0 - F.col("has_upsell"),
        }

    def log_odds(self, delay: Column | None = None) -> Column:
        """Return the weighted sum of the terms, or null if the delay is null."""
        return sum(
            getattr(self, name) * term for name, term in self.terms(delay).items()
        )

    def probability(self, delay: Column | None = None) -> Column:
        """Return the published churn score as a six-place decimal, so sums and ties are exact."""
        return logistic(self.log_odds(delay)).cast(
            DecimalType(SCORE_DECIMAL_PLACES + 1, SCORE_DECIMAL_PLACES)
        )


DEFAULT_SCORECARD = Scorecard()
