"""Subscription billing schedules and payment reconciliation.

A subscription is charged on its start date and once per cycle after that, through its cancellation
date or the end of the window. Each charge is the monthly fee plus all the customer's add-on fees.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.numbers import MONEY_TOTAL, null_to_zero, integer_divide
from churnledger.functions.terms import (
    last_billable_date,
    count_charges_through,
    all_not_null,
    is_completed_attempt,
    is_churned,
)
from churnledger.operators.accounts import PAYMENT_COLUMNS
from churnledger.operators.customers import compute_paid_totals, with_addon_fees
from churnledger.operators.ordered import RangeSlices, running_total
from churnledger.operators.series import union_by_name, explode_range
from churnledger.operators.skew import (
    lookup,
    deduplicate_and_transform_by_keys,
    estimate_task_count,
)
from churnledger.sources.tables import Tables


def compute_billing_terms(
    tables: Tables, window_end: date, cycle_days: int, num_tasks: int | None = None
) -> DataFrame:
    """Compute the charge amount and number of charges due for each subscription."""
    return with_addon_fees(tables.subscriptions, tables.upsells, num_tasks).select(
        "customer_id",
        "start_date",
        (F.col("monthly_fee") + F.col("upsell_fee")).cast(MONEY_TOTAL).alias("amount"),
        count_charges_through(last_billable_date(window_end), cycle_days).alias(
            "charges"
        ),
    )


def build_schedule(
    tables: Tables,
    window_end: date = rules.WINDOW_END,
    cycle_days: int = rules.CYCLE_DAYS,
) -> DataFrame:
    """Build the billing schedule with one row per charge due."""
    charges = _explode_charges(
        compute_billing_terms(tables, window_end, cycle_days), cycle_days
    )
    return charges.select("customer_id", "payment_date", "amount")


def build_ledger(
    tables: Tables,
    window_end: date = rules.WINDOW_END,
    cycle_days: int = rules.CYCLE_DAYS,
) -> DataFrame:
    """Return the charges due with consecutive IDs from 1, assigned by customer and date.

    ID ranges are reserved per subscription to avoid shuffling the much larger set of charges.
    """
    slices = RangeSlices(tables.subscriptions, [], ["customer_id"])
    terms = slices.assign(compute_billing_terms(tables, window_end, cycle_days))
    terms_with_ids = slices.scan(terms, last_id=running_total(F.col("charges")))
    payment_id = F.col("last_id") - F.col("charges") + F.col("cycle") + 1
    return _explode_charges(terms_with_ids, cycle_days).select(
        payment_id.alias("payment_id"), "customer_id", "payment_date", "amount"
    )


def reconcile_payments(
    tables: Tables,
    window_end: date = rules.WINDOW_END,
    cycle_days: int = rules.CYCLE_DAYS,
) -> DataFrame:
    """Find mismatches between recorded payments and charges due, by customer and date.

    Each subscription is co-partitioned with its payments as a single row, and is exploded into
    charges only after the shuffle.
    """

    def aggregate_daily_totals(df: DataFrame) -> DataFrame:
        cycles = F.explode_outer(F.sequence(F.lit(0), F.col("charges") - 1))
        payment_date = F.coalesce("payment_date", _due_date(F.col("cycle"), cycle_days))
        return (
            df.withColumn("cycle", cycles)
            .groupBy("customer_id", payment_date.alias("payment_date"))
            .agg(
                F.bool_or(all_not_null("cycle")).alias("is_due"),
                F.max(F.when(all_not_null("cycle"), F.col("amount"))).alias(
                    "expected_amount"
                ),
                F.count("payment_id").alias("attempts"),
                F.sum(F.when(all_not_null("payment_id"), F.col("amount"))).alias(
                    "charged_amount"
                ),
            )
        )

    num_tasks = estimate_task_count(
        tables.subscriptions.sparkSession, tables.subscriptions.count()
    )
    terms = compute_billing_terms(tables, window_end, cycle_days, num_tasks).where(
        F.col("charges") > 0
    )
    combined = union_by_name(
        [terms, tables.payments.where(is_completed_attempt()).select(*PAYMENT_COLUMNS)]
    )
    daily_totals = deduplicate_and_transform_by_keys(
        combined, ["customer_id"], aggregate_daily_totals, "payment_id", tables.payments
    )
    amount_mismatch = F.coalesce(
        F.col("expected_amount") != F.col("charged_amount"), F.lit(True)
    )
    issue = (
        F.when(F.col("attempts") == 0, "missing")
        .when(~F.col("is_due"), "unexpected")
        .when(F.col("attempts") > 1, "multiple")
        .when(amount_mismatch, "wrong_amount")
    )
    return daily_totals.select(
        "customer_id",
        "payment_date",
        issue.alias("issue"),
        "expected_amount",
        "attempts",
        "charged_amount",
    ).where(all_not_null("issue"))


def compute_arrears_aging(
    tables: Tables, as_of: date = rules.WINDOW_END, cycle_days: int = rules.CYCLE_DAYS
) -> DataFrame:
    """Split each unpaid balance into aging buckets, applying payments to the oldest charges first.

    A customer's charges are equal and evenly spaced, so the buckets can be derived from counts.
    """
    paid_totals = compute_paid_totals(
        tables.payments.where(F.col("payment_date") <= as_of)
    )
    amount = F.col("amount")
    credit = F.greatest(null_to_zero("paid_total"), F.lit(0))

    def overdue_balance(min_age_days: int) -> Column:
        aged_charge_count = count_charges_through(
            F.lit(as_of - timedelta(days=min_age_days)), cycle_days
        )
        return F.greatest(
            F.least("charges", aged_charge_count) * amount - credit, F.lit(0)
        )

    return (
        compute_billing_terms(tables, as_of, cycle_days)
        .where(amount > 0)
        .join(paid_totals, "customer_id", "left")
        .where(overdue_balance(0) > 0)
        .select(
            "customer_id",
            overdue_balance(0).alias("balance"),
            _due_date(integer_divide(credit, amount), cycle_days).alias("oldest_due"),
            (overdue_balance(0) - overdue_balance(31)).alias("days_0_30"),
            (overdue_balance(31) - overdue_balance(61)).alias("days_31_60"),
            (overdue_balance(61) - overdue_balance(91)).alias("days_61_90"),
            overdue_balance(91).alias("days_over_90"),
        )
    )


def compute_early_addon_charges(
    tables: Tables,
    window_end: date = rules.WINDOW_END,
    cycle_days: int = rules.CYCLE_DAYS,
) -> DataFrame:
    """Compute the number and total amount of charges for each add-on before its purchase date."""
    fee = F.col("upsell_monthly_fee")
    purchase_date = F.col("upsell_date")
    early_charges = count_charges_through(
        F.least(last_billable_date(window_end), F.date_sub(purchase_date, 1)),
        cycle_days,
    )
    billable_upsells = tables.upsells.where(all_not_null("upsell_date") & (fee > 0))
    return (
        lookup(
            billable_upsells,
            tables.subscriptions,
            on=["customer_id"],
            sampled=tables.upsells,
        )
        .where(early_charges > 0)
        .select(
            "upsell_id",
            "customer_id",
            early_charges.alias("early_charges"),
            (early_charges * fee).alias("early_amount"),
            (is_churned() & (purchase_date > F.col("cancellation_date"))).alias(
                "after_cancellation"
            ),
        )
        .distinct()
    )


def _explode_charges(terms: DataFrame, cycle_days: int) -> DataFrame:
    cycles = terms.withColumn("cycle", explode_range(F.lit(0), F.col("charges") - 1))
    return cycles.withColumn("payment_date", _due_date(F.col("cycle"), cycle_days))


def _due_date(cycle: Column, cycle_days: int) -> Column:
    return F.date_add("start_date", (cycle * cycle_days).cast("int"))
