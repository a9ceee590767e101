"""Tables maintained incrementally from the support ticket stream.

Tickets are pre-aggregated per customer and day before any sort or join, so the work for even
the largest account is bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnledger.functions.numbers import flag, total
from churnledger.functions.scores import DEFAULT_SCORECARD, Scorecard
from churnledger.functions.terms import all_not_null, is_failed
from churnledger.operators.customers import (
    filter_early_ticket_days,
    count_daily_tickets,
    with_addon_fees,
)
from churnledger.operators.series import union_by_name, explode_range
from churnledger.operators.skew import lookup
from churnledger.sources.store import Append, Upsert
from churnledger.sources.tables import Tables
from churnledger.sources.workspace import materialize
from churnledger.streaming.updater import Batch, Updater

TICKET_COLUMNS = ["ticket_id", "customer_id", "created_date"]


def build_episodes_updater(tickets: DataFrame, max_gap_days: int = 7) -> Updater:
    """Build an updater for `episodes`: sessions of a customer's tickets at most `max_gap_days` apart.

    New tickets are merged with the customer's stored episodes, so a late-arriving ticket can
    combine two episodes into one.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(
        "first_date", "last_date"
    )
    previous_end = F.max("last_date").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def compute_changes(batch: Batch) -> dict:
        daily_counts = batch.rows.groupBy(
            "customer_id", F.col("created_date").alias("first_date")
        ).agg(
            F.max("created_date").alias("last_date"),
            F.count("*").alias("tickets"),
            F.count_if(~F.col("resolved_flag")).alias("unresolved"),
        )
        merged = (
            batch.with_stored(daily_counts, "episodes", "customer_id")
            .withColumn(
                "opens", flag(F.datediff("first_date", previous_end) > max_gap_days)
            )
            .withColumn("episode", F.sum("opens").over(customer_window))
            .groupBy("customer_id", "episode")
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.sum("tickets").alias("tickets"),
                F.sum("unresolved").alias("unresolved"),
            )
        )
        return {"episodes": Upsert(merged.drop("episode"), ["customer_id"])}

    return Updater(
        _select_valid_tickets(tickets, "resolved_flag"), compute_changes, ["ticket_id"]
    )


def build_billing_complaints_updater(
    tickets: DataFrame, payments: DataFrame, lookback_days: int = 7
) -> Updater:
    """Build an updater for `links`: billing tickets with payment failures up to `lookback_days` earlier.

    Either side of the join may arrive first, so both are stored. Each batch recomputes only the
    ticket dates that have a new ticket, or a new failure in their lookback window.
    """
    complaints = tickets.where(F.col("issue_type") == "Billing")
    events = union_by_name([complaints, payments.where(is_failed())]).select(
        all_not_null("ticket_id").alias("is_ticket"),
        F.coalesce("ticket_id", "payment_id").alias("id"),
        "customer_id",
        F.coalesce("created_date", "payment_date").alias("day"),
        "amount",
    )
    join_keys = ["customer_id", "created_date"]

    def explode_ticket_dates(failures: DataFrame) -> DataFrame:
        exploded = failures.withColumn(
            "lag", explode_range(F.lit(0), F.lit(lookback_days))
        )
        return exploded.withColumn("created_date", F.date_add("day", "lag"))

    def compute_changes(batch: Batch) -> dict:
        new_tickets = (
            batch.rows.where("is_ticket")
            .select("id", "customer_id", "day")
            .toDF(*TICKET_COLUMNS)
        )
        new_failures = (
            batch.rows.where(~F.col("is_ticket"))
            .groupBy("customer_id", "day")
            .agg(F.count("*").alias("failures"), total("amount").alias("amount"))
        )
        affected_keys = union_by_name(
            df.select(*join_keys)
            for df in (new_tickets, explode_ticket_dates(new_failures))
        )
        recent_failures = (
            batch.with_nearby(new_failures, "failure_days")
            .join(
                batch.rows.select("customer_id").distinct(), "customer_id", "left_semi"
            )
            .transform(explode_ticket_dates)
            .join(affected_keys.distinct(), join_keys, "left_semi")
            .groupBy(*join_keys)
            .agg(
                F.sum("failures").alias("failed_payments"),
                F.sum("amount").alias("failed_amount"),
                F.max("day").alias("last_failed_date"),
            )
        )
        links = lookup(
            batch.with_nearby(new_tickets, "tickets"), recent_failures, on=join_keys
        )
        return {
            "tickets": Append(new_tickets, ["customer_id"]),
            "failure_days": Append(new_failures, ["customer_id"]),
            "links": Upsert(
                links.where(all_not_null("failed_payments")), ["ticket_id"]
            ),
        }

    return Updater(
        events.where(all_not_null("customer_id", "day")),
        compute_changes,
        ["is_ticket", "id"],
    )


def build_risk_alerts_updater(
    tickets: DataFrame,
    tables: Tables,
    card: Scorecard = DEFAULT_SCORECARD,
    threshold: float = 0.3,
) -> Updater:
    """Build an updater for `alerts`: customers whose early tickets raised their score to `threshold`.

    A late-arriving ticket can change the alert date, so the daily counts are stored and a
    customer's history is rescored whenever one of those counts changes.
    """
    if card.tickets < 0:
        raise ValueError(
            "an alert is never withdrawn, so tickets must not lower the score"
        )
    installed = tables.customers.join(tables.installations, "customer_id")
    profiles = materialize(
        with_addon_fees(
            installed.where(all_not_null("installation_delay_days")), tables.upsells
        ).select("customer_id", "signup_date", "installation_delay_days", "has_upsell")
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("created_date")
    is_high_risk = F.col("churn_prob") >= threshold

    def compute_changes(batch: Batch) -> dict:
        daily_counts = count_daily_tickets(batch.rows)
        early_counts = batch.cache(
            filter_early_ticket_days(daily_counts, profiles, card.ticket_days)
        )
        alerts = (
            batch.with_stored(early_counts, "early_tickets", "customer_id")
            .withColumn("tickets_first_60d", F.sum("tickets").over(cumulative_window))
            .join(profiles, "customer_id")
            .withColumn("churn_prob", card.probability())
            .groupBy("customer_id")
            .agg(
                F.min(F.when(is_high_risk, F.col("created_date"))).alias("alert_date"),
                F.max("tickets_first_60d").alias("tickets_first_60d"),
                F.max("churn_prob").alias("churn_prob"),
            )
            .where(is_high_risk)
        )
        return {
            "early_tickets": Append(early_counts, ["customer_id"]),
            "alerts": Upsert(alerts, ["customer_id"]),
        }

    return Updater(_select_valid_tickets(tickets), compute_changes, ["ticket_id"])


def _select_valid_tickets(tickets: DataFrame, *extra_columns: str) -> DataFrame:
    return tickets.where(all_not_null(*TICKET_COLUMNS)).select(
        *TICKET_COLUMNS, *extra_columns
    )
