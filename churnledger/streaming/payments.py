"""Tables maintained incrementally from the payment stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnledger.functions.dates import month_label, to_month_number
from churnledger.functions.numbers import MONEY_TOTAL, null_to_zero, total
from churnledger.functions.terms import (
    all_not_null,
    is_completed_attempt,
    is_failed,
    is_paid,
)
from churnledger.operators.skew import lookup
from churnledger.sources.store import Append, Upsert
from churnledger.streaming.updater import Batch, Updater

PAYMENT_COLUMNS = [
    "payment_id",
    "customer_id",
    "payment_date",
    "amount",
    "payment_status",
]


def build_ledger_updater(payments: DataFrame) -> Updater:
    """Build an updater that appends each payment once: to `ledger` if valid, else to `quarantine`.

    Quarantined rows include the rejection reason.
    """
    rejection_reason = (
        F.when(~all_not_null("customer_id"), "no_customer")
        .when(~all_not_null("payment_date"), "no_date")
        .when(~all_not_null("amount"), "no_amount")
        .when(~is_completed_attempt().eqNullSafe(True), "bad_status")
    )

    def compute_changes(batch: Batch) -> dict:
        return {
            "ledger": Append(batch.rows.where(rejection_reason.isNull())),
            "quarantine": Append(
                batch.rows.withColumn("reason", rejection_reason).where(
                    all_not_null("reason")
                )
            ),
        }

    return Updater(payments, compute_changes, ["payment_id"])


def build_regional_kpis_updater(payments: DataFrame, customers: DataFrame) -> Updater:
    """Build an updater for `regional_kpis`: payment counts and paid revenue by month and region."""
    count_conditions = {
        "payments_total": F.lit(True),
        "payments_paid": is_paid(),
        "payments_failed": is_failed(),
    }
    regions = customers.select("customer_id", "region")

    def compute_changes(batch: Batch) -> dict:
        batch_kpis = (
            lookup(batch.rows, regions, on=["customer_id"])
            .groupBy(to_month_number("payment_date").alias("year_month"), "region")
            .agg(
                *[
                    F.count_if(condition).alias(name)
                    for name, condition in count_conditions.items()
                ],
                _sum_paid_amount().alias("revenue_paid"),
            )
            .withColumn("year_month", month_label(F.col("year_month")))
        )
        sums = [
            *[F.sum(name).alias(name) for name in count_conditions],
            _money_sum("revenue_paid"),
        ]
        grouped = batch.with_stored(batch_kpis, "regional_kpis").groupBy(
            "year_month", "region"
        )
        return {"regional_kpis": grouped.agg(*sums)}

    return Updater(
        payments.where(all_not_null("payment_date")).select(*PAYMENT_COLUMNS),
        compute_changes,
        ["payment_id"],
    )


def build_failure_windows_updater(
    payments: DataFrame, min_attempts: int = 20, alert_rate: float = 0.09
) -> Updater:
    """Build an updater for `windows`: the payment failure rate and an alert flag per window.

    Windows cover 24 hours of booking time and slide every 6 hours.
    """
    attempts = F.col("attempts")
    failure_rate = F.col("failures") / F.col("attempts")

    def compute_changes(batch: Batch) -> dict:
        # Pre-aggregate in 6-hour tumbling windows, so only the counts are expanded into sliding ones.
        batch_counts = (
            batch.rows.groupBy(F.window("booked_at", "6 hours")["start"].alias("slot"))
            .agg(
                F.count("*").alias("attempts"),
                F.count_if(is_failed()).alias("failures"),
            )
            .withColumn(
                "window_start", F.window("slot", "24 hours", "6 hours")["start"]
            )
            .drop("slot")
        )
        windows = (
            batch.with_stored(batch_counts, "windows", "window_start")
            .groupBy("window_start")
            .agg(
                F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures")
            )
            .withColumn("failure_rate", failure_rate)
            .withColumn(
                "is_alert", (attempts >= min_attempts) & (failure_rate > alert_rate)
            )
        )
        return {"windows": Upsert(windows, ["window_start"])}

    completed = payments.where(is_paid() | is_failed())
    outcomes = completed.select("payment_id", "payment_status", "booked_at")
    return Updater(outcomes, compute_changes, ["payment_id"])


def build_dunning_updater(payments: DataFrame) -> Updater:
    """Build an updater for `accounts`: each customer's paid total, open failures and dunning stage.

    A late-arriving successful payment may resolve only some of an account's failures, so the open
    ones are stored as rows of `open_failures`. A resolved failure never reopens, and is deleted.
    """
    sort_key = F.struct("payment_date", "payment_id")
    open_failures = null_to_zero("count")
    stage = (
        F.when(open_failures == 0, "current")
        .when(open_failures == 1, "reminder")
        .otherwise("collections")
    )

    def compute_changes(batch: Batch) -> dict:
        batch_totals = batch.rows.groupBy("customer_id").agg(
            _sum_paid_amount().alias("paid_total"),
            F.max(F.when(is_paid(), sort_key)).alias("last_paid"),
        )
        affected_accounts = batch.cache(
            batch.with_stored(batch_totals, "accounts", "customer_id")
            .groupBy("customer_id")
            .agg(_money_sum("paid_total"), F.max("last_paid").alias("last_paid"))
        )
        new_failures = batch.rows.where(is_failed()).select(
            "customer_id", "payment_date", "payment_id"
        )
        unresolved = batch.cache(
            lookup(
                batch.with_nearby(new_failures, "open_failures"),
                affected_accounts,
                on=["customer_id"],
            )
            .where(
                all_not_null("paid_total")
                & (~all_not_null("last_paid") | (sort_key > F.col("last_paid")))
            )
            .select(*new_failures.columns)
        )
        accounts = affected_accounts.join(
            unresolved.groupBy("customer_id").count(), "customer_id", "left"
        )
        accounts = accounts.select(
            *affected_accounts.columns,
            open_failures.alias("open_failures"),
            stage.alias("stage"),
        )
        return {
            "accounts": Upsert(accounts, ["customer_id"]),
            "open_failures": Upsert(
                unresolved, ["customer_id"], replaced=affected_accounts
            ),
        }

    return Updater(
        payments.where(is_completed_attempt()).select(*PAYMENT_COLUMNS),
        compute_changes,
        ["payment_id"],
    )


def _sum_paid_amount() -> Column:
    return total(F.when(is_paid(), F.col("amount")))


def _money_sum(name: str) -> Column:
    """Sum a money column with a fixed result type, so precision does not widen between batches."""
    return F.sum(name).cast(MONEY_TOTAL).alias(name)
