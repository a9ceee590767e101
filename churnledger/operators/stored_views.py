"""The four analytical views as persistent views, available to every session using the catalog.

Persistent views require SQL, so these mirror the functions in `views`; tests check that both agree.
"""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.operators.skew import find_hot_values
from churnledger.sources.catalog import define_view

CUSTOMER_BASE = """
    SELECT customer_id, signup_date, region, age_group, acquisition_channel,
        contract_length_months, subscription_id, start_date AS subscription_start_date,
        monthly_fee, status AS subscription_status, cancellation_date,
        int(cancellation_date IS NOT NULL) AS is_churned,
        completed_date AS install_date, installation_delay_days AS install_delay_days,
        coalesce(tickets, 0) AS tickets_60d, hours AS avg_resolution_time_hours_60d,
        coalesce(bought, 0) AS has_upsell
    FROM {database}.customers
    LEFT JOIN {database}.subscriptions USING (customer_id)
    LEFT JOIN {database}.installations USING (customer_id)
    LEFT JOIN (
        SELECT customer_id, count(*) AS tickets, avg(resolution_time_hours) AS hours
        FROM {database}.support_tickets
        WHERE created_date >= date_sub({today}, {ticket_days})
        GROUP BY customer_id
    ) USING (customer_id)
    LEFT JOIN (SELECT DISTINCT customer_id, 1 AS bought FROM {database}.upsells) USING (customer_id)
"""

# As in `skew.lookup`, broadcast the accounts that were hot at view creation to avoid shuffling their
# payments. That list affects only the plan, so the view stays valid when the tables are reloaded.
PAYMENTS_ENRICHED = """
    WITH accounts AS (
        SELECT * FROM {database}.customers FULL JOIN {database}.subscriptions USING (customer_id)
    ), joined AS (
        SELECT * FROM (SELECT * FROM {database}.payments WHERE NOT ({is_large}))
        LEFT JOIN accounts USING (customer_id)
        UNION ALL
        SELECT /*+ BROADCAST(large) */ * FROM (SELECT * FROM {database}.payments WHERE {is_large})
        LEFT JOIN (SELECT * FROM accounts WHERE {is_large}) AS large USING (customer_id)
    )
    SELECT payment_id, customer_id, payment_date, amount, payment_status,
        region, age_group, acquisition_channel, contract_length_months,
        subscription_id, monthly_fee, status AS subscription_status, cancellation_date,
        int(cancellation_date IS NOT NULL) AS is_churned
    FROM joined
"""

CHURN_DRIVERS = """
    SELECT customer_id, region, age_group, acquisition_channel, contract_length_months,
        install_delay_days, tickets_60d, avg_resolution_time_hours_60d, has_upsell,
        monthly_fee, is_churned
    FROM {database}.v_customer_base
"""

MONTHLY_KPIS = """
    SELECT date_format(month, 'yyyy-MM') AS year_month, revenue_paid, payments_total,
        payments_paid, coalesce(cancellations, 0) AS churned_customers
    FROM (
        SELECT trunc(payment_date, 'month') AS month,
            coalesce(sum(amount) FILTER (WHERE payment_status = 'paid'), 0) AS revenue_paid,
            count(*) AS payments_total, count_if(payment_status = 'paid') AS payments_paid
        FROM {database}.payments
        GROUP BY ALL
    )
    LEFT JOIN (
        SELECT trunc(cancellation_date, 'month') AS month, count(*) AS cancellations
        FROM {database}.subscriptions
        GROUP BY ALL
    ) USING (month)
"""

VIEW_DEFINITIONS = {
    "v_customer_base": CUSTOMER_BASE,
    "v_payments_enriched": PAYMENTS_ENRICHED,
    "v_churn_drivers": CHURN_DRIVERS,
    "v_monthly_kpis": MONTHLY_KPIS,
}


def create_views(spark: SparkSession, database: str, as_of: date | None = None) -> None:
    """Create the views in the core tables' database, replacing any objects with the same names.

    The views are not materialized. Without `as_of`, recent tickets are relative to the query date.
    """
    as_of_sql = f"DATE '{as_of.isoformat()}'" if as_of else "current_date()"
    params = {
        "today": as_of_sql,
        "ticket_days": rules.TICKET_DAYS,
        "is_large": _build_hot_account_predicate(spark, database),
    }
    for name, definition in VIEW_DEFINITIONS.items():
        define_view(
            spark, f"{database}.{name}", definition.format(database=database, **params)
        )


def _build_hot_account_predicate(spark: SparkSession, database: str) -> str:
    """Build a null-safe SQL predicate matching the bounded set of hot accounts in `payments`."""
    payers = spark.table(f"{database}.payments").select("customer_id")
    hot_ids = find_hot_values(payers, F.col("customer_id"))
    ids_sql = ", ".join(map(str, sorted(hot_ids - {None})))
    predicates = ["customer_id IS NULL"] * bool(hot_ids) + [
        f"customer_id IN ({ids_sql})"
    ] * bool(ids_sql)
    return " OR ".join(predicates) or "false"
