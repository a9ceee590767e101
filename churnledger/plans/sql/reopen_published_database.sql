WITH recent AS (FROM support_tickets WHERE created_date >= DATE '2025-11-01'),
base AS (
    SELECT c.*, subscription_id, start_date AS subscription_start_date, monthly_fee,
        status AS subscription_status, cancellation_date,
        CAST(cancellation_date IS NOT NULL AS INT) AS is_churned,
        completed_date AS install_date, installation_delay_days AS install_delay_days,
        (SELECT count(*) FROM recent t WHERE t.customer_id = c.customer_id) AS tickets_60d,
        (SELECT avg(resolution_time_hours) FROM recent t WHERE t.customer_id = c.customer_id)
            AS avg_resolution_time_hours_60d,
        CAST(EXISTS (FROM upsells x WHERE x.customer_id = c.customer_id) AS INT) AS has_upsell
    FROM customers c
    LEFT JOIN subscriptions USING (customer_id)
    LEFT JOIN installations USING (customer_id)
),
enriched AS (
    SELECT *, status AS subscription_status, CAST(cancellation_date IS NOT NULL AS INT) AS is_churned
    FROM payments
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN subscriptions USING (customer_id)
),
months AS (
    SELECT strftime(payment_date, '%Y-%m') AS year_month,
        coalesce(sum(amount) FILTER (payment_status = 'paid'), 0) AS revenue_paid,
        count(*) AS payments_total, count(*) FILTER (payment_status = 'paid') AS payments_paid
    FROM payments
    GROUP BY ALL
),
kpis AS (
    SELECT *,
        (SELECT count(*) FROM subscriptions WHERE strftime(cancellation_date, '%Y-%m') = year_month)
            AS churned_customers
    FROM months
),
payment_view AS (SELECT * EXCLUDE (booked_at, signup_date, start_date, status) FROM enriched),
drivers AS (
    SELECT * EXCLUDE (signup_date, subscription_id, subscription_start_date, subscription_status,
        cancellation_date, install_date)
    FROM base
),
sizes(object_name, object_type, column_count, row_count, null_cells, customers) AS (
    SELECT 'customers', 'table', 6, count(*),
        sum(list_sum([*COLUMNS('^is_null_')])), count(DISTINCT customer_id)
    FROM (SELECT *, CAST(COLUMNS(*) IS NULL AS INT) AS 'is_null_\0' FROM customers)
    UNION ALL
    SELECT 'subscriptions', 'table', 6, count(*),
        sum(list_sum([*COLUMNS('^is_null_')])), count(DISTINCT customer_id)
    FROM (SELECT *, CAST(COLUMNS(*) IS NULL AS INT) AS 'is_null_\0' FROM subscriptions)
    UNION ALL
    SELECT 'installations', 'table', 7, count(*),
        sum(list_sum([*COLUMNS('^is_null_')])), count(DISTINCT customer_id)
    FROM (SELECT *, CAST(COLUMNS(*) IS NULL AS INT) AS 'is_null_\0' FROM installations)
    UNION ALL
    SELECT 'support_tickets', 'table', 6, count(*),
        sum(list_sum([*COLUMNS('^is_null_')])), count(DISTINCT customer_id)
    FROM (SELECT *, CAST(COLUMNS(*) IS NULL AS INT) AS 'is_null_\0' FROM support_tickets)
    UNION ALL
    SELECT 'upsells', 'table', 5, count(*),
        sum(list_sum([*COLUMNS('^is_null_')])), count(DISTINCT customer_id)
    FROM (SELECT *, CAST(COLUMNS(*) IS NULL AS INT) AS 'is_null_\0' FROM upsells)
    UNION ALL
    SELECT 'payments', 'table', 6, count(*),
        sum(list_sum([*COLUMNS('^is_null_')])), count(DISTINCT customer_id)
    FROM (SELECT *, CAST(COLUMNS(*) IS NULL AS INT) AS 'is_null_\0' FROM payments)
    UNION ALL
    SELECT 'v_customer_base', 'view', 17, count(*),
        sum(list_sum([*COLUMNS('^is_null_')])), count(DISTINCT customer_id)
    FROM (SELECT *, CAST(COLUMNS(*) IS NULL AS INT) AS 'is_null_\0' FROM base)
    UNION ALL
    SELECT 'v_payments_enriched', 'view', 14, count(*),
        sum(list_sum([*COLUMNS('^is_null_')])), count(DISTINCT customer_id)
    FROM (SELECT *, CAST(COLUMNS(*) IS NULL AS INT) AS 'is_null_\0' FROM payment_view)
    UNION ALL
    SELECT 'v_churn_drivers', 'view', 11, count(*),
        sum(list_sum([*COLUMNS('^is_null_')])), count(DISTINCT customer_id)
    FROM (SELECT *, CAST(COLUMNS(*) IS NULL AS INT) AS 'is_null_\0' FROM drivers)
    UNION ALL
    SELECT 'v_monthly_kpis', 'view', 5, count(*),
        sum(list_sum([*COLUMNS('^is_null_')])), NULL
    FROM (SELECT *, CAST(COLUMNS(*) IS NULL AS INT) AS 'is_null_\0' FROM kpis)
)
SELECT * REPLACE (CAST(coalesce(null_cells, 0) AS BIGINT) AS null_cells) FROM sizes
