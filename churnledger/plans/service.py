"""Jobs for installations and customer support."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnledger import rules
from churnledger.operators import amendments, billing, coverage, installations, support
from churnledger.operators.customers import with_early_tickets
from churnledger.sources.tables import Tables
from churnledger.sources.workspace import materialize


def installation_sla(
    spark: SparkSession, data_dir: str, *, sla_days: int = rules.SLA_DAYS
) -> DataFrame:
    """Compute each signup's installation dates and flag SLA breaches."""
    return installations.schedule_installations(
        Tables.from_folder(spark, data_dir).signups, sla_days
    ).distinct()


def install_success_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each installation's probability of first-visit success."""
    return installations.score_first_visit_success(
        Tables.from_folder(spark, data_dir).installations
    )


def ticket_propensity(
    spark: SparkSession, data_dir: str, *, base_rate: float = rules.EARLY_TICKET_RATE
) -> DataFrame:
    """Estimate the probability and expected number of early tickets for each installation."""
    tables = Tables.from_folder(spark, data_dir)
    return installations.score_ticket_propensity(tables.installations, base_rate)


def install_sla_report(
    spark: SparkSession, data_dir: str, *, sla_days: int = rules.SLA_DAYS
) -> DataFrame:
    """Report installation delays, SLA breaches and first-visit success by region and month."""
    tables = Tables.from_folder(spark, data_dir)
    return installations.build_sla_report(
        tables.installations, tables.customers, sla_days
    )


def early_ticket_counts(
    spark: SparkSession, data_dir: str, *, days: int = rules.TICKET_DAYS
) -> DataFrame:
    """Count each customer's tickets in the first `days` days after signup."""
    tables = Tables.from_folder(spark, data_dir)
    ticket_counts = with_early_tickets(tables.customers, tables.support_tickets, days)
    return ticket_counts.select("customer_id", "tickets_first_60d")


def ticket_resolution_report(
    spark: SparkSession, data_dir: str, *, repeat_days: int = 14
) -> DataFrame:
    """Report ticket volume, resolution times and repeat contacts by issue type and month."""
    tables = Tables.from_folder(spark, data_dir)
    return support.build_resolution_report(tables.support_tickets, repeat_days)


def churn_after_ticket(
    spark: SparkSession,
    data_dir: str,
    *,
    window_end: date = rules.WINDOW_END,
    days: int = 30,
) -> DataFrame:
    """Compute churn within `days` days of a ticket, by ticket category."""
    tables = Tables.from_folder(spark, data_dir)
    tickets = tables.support_tickets
    return support.compute_churn_after_ticket(
        tickets, tables.subscriptions, window_end, days
    )


def tickets_open_by_terms(
    spark: SparkSession, data_dir: str, *, window_end: date = rules.WINDOW_END
) -> DataFrame:
    """Compute open ticket counts and durations for each subscription version's validity period."""
    tables = Tables.from_folder(spark, data_dir)
    history = amendments.build_history(tables.subscription_changes, "customer_id")
    periods = history.select(
        "subscription_id", "version", "customer_id", "valid_from", "valid_to"
    )
    return support.add_open_ticket_stats(
        materialize(periods), tables.support_tickets, window_end
    )


def service_credits(
    spark: SparkSession,
    data_dir: str,
    *,
    window_end: date = rules.WINDOW_END,
    cycle_days: int = rules.CYCLE_DAYS,
) -> DataFrame:
    """Compute prorated credits on each charge for the time its customer had a ticket open."""
    tables = Tables.from_folder(spark, data_dir)
    charges = billing.build_schedule(tables, window_end, cycle_days)
    return support.join_open_tickets_to_charges(
        charges, tables.support_tickets, window_end, cycle_days
    )


def charge_credits(
    spark: SparkSession,
    data_dir: str,
    *,
    window_end: date = rules.WINDOW_END,
    cycle_days: int = rules.CYCLE_DAYS,
) -> DataFrame:
    """Compute one credit note per charge, counting overlapping ticket intervals only once."""
    tables = Tables.from_folder(spark, data_dir)
    charges = billing.build_schedule(tables, window_end, cycle_days)
    return coverage.compute_credits_by_charge(
        charges, tables.support_tickets, window_end, cycle_days
    )


def unpaid_service_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    window_end: date = rules.WINDOW_END,
    cycle_days: int = rules.CYCLE_DAYS,
) -> DataFrame:
    """List the date ranges in which a subscription was active but not covered by a payment."""
    tables = Tables.from_folder(spark, data_dir)
    return coverage.find_unpaid_gaps(
        tables.subscriptions, tables.payments, window_end, cycle_days
    )
