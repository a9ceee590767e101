"""Business rules as persistent SQL functions, available to every session using the catalog.

They mirror the column expressions in `functions` and `operators`; tests check that both agree.
A session caches a function's body after the first call, so prices and weights are not inlined.
Instead, each query reads them from the database's `price_rules` and `scorecard`.
Spark resolves table functions such as `charge_dates` only in the current database, set by `USE`.
"""

from dataclasses import asdict

from pyspark.sql import SparkSession

from churnledger import rules
from churnledger.functions.scores import SCORE_DECIMAL_PLACES, Scorecard
from churnledger.sources.catalog import define_view


def _clamp_sql(value: str, low: object, high: object) -> str:
    return f"if(({value}) IS NULL, NULL, least(greatest({value}, {low}), {high}))"


def _price_sql(kind: str) -> str:
    predicate = f"kind = '{kind}' AND label = {kind}"
    return f"(SELECT max(amount) FROM {{database}}.price_rules WHERE {predicate})"


def _scorecard_weight_sql(weight: str) -> str:
    return f"(SELECT {weight} FROM {{database}}.scorecard)"


_QUOTED_FEE_SQL = f"base_fee + {_price_sql('region')} + {_price_sql('channel')}"
_TICKET_PROBABILITY_SQL = (
    f"{rules.EARLY_TICKET_RATE}D + delay_days / 80 + 0.18D * int(NOT first_visit_ok)"
)
_END_DATE_SQL = "least(cancellation_date, window_end)"

# Each function's signature, comment and body.
FUNCTION_DEFINITIONS = [
    (
        """monthly_fee(base_fee DECIMAL(12, 2), region STRING, channel STRING)
        RETURNS DECIMAL(12, 2)""",
        "The quoted fee adjusted for region and channel; null if either is not listed",
        _clamp_sql(_QUOTED_FEE_SQL, rules.MIN_FEE, rules.MAX_FEE),
    ),
    (
        "installation_delay(raw_delay_days DOUBLE) RETURNS INT",
        "The reported delay: bounded, then rounded to whole days with halves to even",
        f"bround({_clamp_sql('raw_delay_days', 0, rules.MAX_DELAY_DAYS)})",
    ),
    (
        "success_prob(delay_days DOUBLE) RETURNS DOUBLE",
        "The chance that an installation works on the first visit",
        f"round({_clamp_sql('0.95D - delay_days / 60', 0.75, 0.97)}, {SCORE_DECIMAL_PLACES})",
    ),
    (
        "ticket_prob(delay_days DOUBLE, first_visit_ok BOOLEAN) RETURNS DOUBLE",
        "The chance that an installation is followed by an early support ticket",
        f"round({_clamp_sql(_TICKET_PROBABILITY_SQL, 0.05, 0.75)}, {SCORE_DECIMAL_PLACES})",
    ),
    (
        "churn_prob(delay_days DOUBLE, early_tickets BIGINT, has_upsell BOOLEAN) RETURNS DOUBLE",
        "The churn risk by the published scorecard",
        f"""round(1 / (1 + exp(-(
            {_scorecard_weight_sql("intercept")}
            + {_scorecard_weight_sql("delay")} * {_clamp_sql("delay_days / 10", 0, 3)}
            + {_scorecard_weight_sql("tickets")} * {_clamp_sql("early_tickets / 3", 0, 2)}
            + {_scorecard_weight_sql("over_sla")} * int(delay_days > {_scorecard_weight_sql("sla_days")})
            + {_scorecard_weight_sql("no_upsell")} * int(NOT has_upsell)
        ))), {SCORE_DECIMAL_PLACES})""",
    ),
    (
        """charge_dates(start_date DATE, cancellation_date DATE, window_end DATE)
        RETURNS TABLE (charge_date DATE)""",
        "The days on which a subscription is charged, through its cancellation or the window end",
        f"""SELECT * FROM explode(if(
            start_date <= {_END_DATE_SQL},
            sequence(start_date, {_END_DATE_SQL}, INTERVAL {rules.CYCLE_DAYS} DAYS),
            NULL
        ))""",
    ),
]


def create_rule_functions(
    spark: SparkSession, database: str, scorecard: Scorecard
) -> None:
    """Create the scorecard view and SQL functions. `price_rules` must exist in the database."""
    weights = ", ".join(
        f"{float(value)}D AS {name}" for name, value in asdict(scorecard).items()
    )
    define_view(spark, f"{database}.scorecard", f"SELECT {weights}")
    for signature, comment, body in FUNCTION_DEFINITIONS:
        spark.sql(
            f"CREATE OR REPLACE FUNCTION {database}.{signature} COMMENT '{comment}' "
            f"RETURN {body.format(database=database)}"
        )
