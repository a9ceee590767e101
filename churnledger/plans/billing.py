"""Jobs for billing and collections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnledger import rules
from churnledger.functions.numbers import cast_decimals_to_double
from churnledger.operators import (
    accounts,
    amendments,
    billing,
    customers,
    heavy_hitters,
)
from churnledger.operators.ordered import number_rows
from churnledger.sources.store import Store
from churnledger.sources.tables import Tables


def upsell_fee_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total add-on fees and whether they have a paid add-on."""
    tables = Tables.from_folder(spark, data_dir)
    fees = customers.with_addon_fees(
        tables.customers.select("customer_id"), tables.upsells
    )
    return cast_decimals_to_double(fees)


def total_monthly_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's total monthly fee: the subscription fee plus all add-ons."""
    return cast_decimals_to_double(
        customers.compute_total_monthly_fees(Tables.from_folder(spark, data_dir))
    )


def billing_schedule(
    spark: SparkSession,
    data_dir: str,
    *,
    window_end: date = rules.WINDOW_END,
    cycle_days: int = rules.CYCLE_DAYS,
) -> DataFrame:
    """Preview the charges due, without assigning IDs or persisting them."""
    tables = Tables.from_folder(spark, data_dir)
    return cast_decimals_to_double(
        billing.build_schedule(tables, window_end, cycle_days)
    )


def billing_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    window_end: date = rules.WINDOW_END,
    cycle_days: int = rules.CYCLE_DAYS,
) -> DataFrame:
    """Write the numbered ledger of all charges due. A rerun overwrites it with the same IDs."""
    tables = Tables.from_folder(spark, data_dir)
    store = Store(spark, output_dir)
    store.commit({"ledger": billing.build_ledger(tables, window_end, cycle_days)})
    return cast_decimals_to_double(store.read("ledger"))


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row IDs to recorded payments, ordered by customer and date."""
    payments = Tables.from_folder(spark, data_dir).payments
    payment_keys = payments.select("payment_id", "customer_id", "payment_date")
    sort_columns = ["customer_id", "payment_date", "payment_id"]
    return number_rows(payment_keys, sort_columns, "row_id", distinct=True)


def billing_reconciliation(
    spark: SparkSession, data_dir: str, *, window_end: date = rules.WINDOW_END
) -> DataFrame:
    """List missing, unexpected, duplicate and incorrect charges."""
    tables = Tables.from_folder(spark, data_dir)
    return cast_decimals_to_double(billing.reconcile_payments(tables, window_end))


def arrears_aging(
    spark: SparkSession, data_dir: str, *, as_of: date = rules.WINDOW_END
) -> DataFrame:
    """Age each customer's unpaid balance, applying payments to the oldest charges first (FIFO)."""
    return cast_decimals_to_double(
        billing.compute_arrears_aging(Tables.from_folder(spark, data_dir), as_of)
    )


def addon_early_billing(
    spark: SparkSession, data_dir: str, *, window_end: date = rules.WINDOW_END
) -> DataFrame:
    """Compute the overcharge from billing add-ons before their purchase date."""
    tables = Tables.from_folder(spark, data_dir)
    return cast_decimals_to_double(
        billing.compute_early_addon_charges(tables, window_end)
    )


def failed_payment_streaks(
    spark: SparkSession, data_dir: str, *, min_failures: int = 2
) -> DataFrame:
    """Find streaks of consecutive failed payments for collections to follow up."""
    payments = Tables.from_folder(spark, data_dir).payments
    return cast_decimals_to_double(
        accounts.find_failure_streaks(payments, min_failures)
    )


def failed_payment_recovery(
    spark: SparkSession, data_dir: str, *, max_days: int = 14
) -> DataFrame:
    """Match each failed payment to the successful retry that recovered it."""
    payments = Tables.from_folder(spark, data_dir).payments
    return cast_decimals_to_double(accounts.find_failure_recoveries(payments, max_days))


def double_charges(
    spark: SparkSession, data_dir: str, *, max_days: int = 3
) -> DataFrame:
    """Find refund candidates where the same amount was paid twice within `max_days`."""
    payments = Tables.from_folder(spark, data_dir).payments
    return cast_decimals_to_double(accounts.find_double_charges(payments, max_days))


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every account's statement lines, with running and trailing paid totals."""
    return cast_decimals_to_double(
        accounts.build_statements(Tables.from_folder(spark, data_dir).payments)
    )


def payments_as_of_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to the subscription fee and status as of its payment date."""
    tables = Tables.from_folder(spark, data_dir)
    payments = tables.payments
    changes = tables.subscription_changes
    enriched_df = amendments.join_terms_as_of_payment(
        payments, changes, tables.subscriptions
    )
    return cast_decimals_to_double(enriched_df)


def approx_top_failing_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    top_n: int = 20,
    capacity: int = heavy_hitters.CAPACITY,
) -> DataFrame:
    """Find the accounts with the most failures in each month range, using only stored summaries.

    Each monthly summary holds at most `capacity` accounts. Estimates never overcount, and
    undercount by at most the range's failures_total / `capacity`.
    """
    payments = Tables.from_folder(spark, data_dir).payments
    store = Store(spark, output_dir)
    store.commit(
        {
            "failure_summaries": heavy_hitters.summarize_monthly_failures(
                payments, capacity
            )
        }
    )
    return heavy_hitters.get_top_accounts_by_range(
        store.read("failure_summaries"), top_n
    )
