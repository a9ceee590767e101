"""Installation scheduling, SLA reporting and delay-based scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions import scores
from churnledger.functions.dates import month_label, to_month_number
from churnledger.functions.numbers import clamp, total
from churnledger.functions.terms import all_not_null
from churnledger.operators.percentiles import percentile, rank_values

DELAY_COLUMN = "installation_delay_days"


def schedule_installations(
    signups: DataFrame, sla_days: int = rules.SLA_DAYS
) -> DataFrame:
    """Compute installation dates for each signup and flag SLA breaches.

    The raw delay is clamped, then rounded to whole days using half-even rounding.
    """
    scheduled_date = F.date_add("signup_date", "lead_days")
    delay = F.bround(clamp(F.col("raw_delay_days"), 0, rules.MAX_DELAY_DAYS)).cast(
        "int"
    )
    return signups.select(
        "customer_id",
        scheduled_date.alias("scheduled_date"),
        F.date_add(scheduled_date, delay).alias("completed_date"),
        delay.alias(DELAY_COLUMN),
        (delay > sla_days).alias("over_sla_flag"),
    )


def score_first_visit_success(installations: DataFrame) -> DataFrame:
    """Score each installation's probability of succeeding on the first visit."""
    probability = F.round(
        scores.first_visit_success_probability(F.col(DELAY_COLUMN)),
        scores.SCORE_DECIMAL_PLACES,
    )
    return installations.select(
        "installation_id", "customer_id", probability.alias("success_prob")
    )


def score_ticket_propensity(
    installations: DataFrame, base_rate: float = rules.EARLY_TICKET_RATE
) -> DataFrame:
    """Score the probability and intensity of early support tickets for each installation."""
    probability = scores.early_ticket_probability(
        F.col(DELAY_COLUMN), F.col("first_time_success_flag"), base_rate
    )
    intensity = scores.early_ticket_intensity(F.col(DELAY_COLUMN))
    return installations.select(
        "installation_id",
        "customer_id",
        F.round(probability, scores.SCORE_DECIMAL_PLACES).alias("ticket_prob"),
        F.round(intensity, scores.SCORE_DECIMAL_PLACES).alias("ticket_intensity"),
    )


def build_sla_report(
    installations: DataFrame, customers: DataFrame, sla_days: int = rules.SLA_DAYS
) -> DataFrame:
    """Report delays, SLA breaches and first-visit success of completed jobs by month and region."""
    histogram = (
        installations.where(all_not_null("completed_date", DELAY_COLUMN))
        .join(customers, "customer_id", "left")
        .groupBy(
            to_month_number("completed_date").alias("month"), "region", DELAY_COLUMN
        )
        .agg(
            F.count("*").alias("jobs"),
            F.count("first_time_success_flag").alias("assessed"),
            F.count_if("first_time_success_flag").alias("worked"),
        )
    )
    jobs = F.col("jobs")
    return (
        rank_values(histogram, ["month", "region"], DELAY_COLUMN, "jobs")
        .groupBy(month_label(F.col("month")).alias("year_month"), "region")
        .agg(
            F.sum(jobs).alias("installations"),
            (F.sum(jobs * F.col(DELAY_COLUMN)) / F.sum(jobs)).alias("avg_delay"),
            percentile(DELAY_COLUMN, 90).alias("p90_delay"),
            (total(F.when(F.col(DELAY_COLUMN) > sla_days, jobs)) / F.sum(jobs)).alias(
                "breach_rate"
            ),
            F.try_divide(F.sum("worked"), F.sum("assessed")).alias("first_time_rate"),
        )
    )
