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
records AS (
    SELECT unnest(['v_customer_base', 'v_churn_drivers']) AS view_name, to_json(base) AS record
    FROM base
    UNION ALL SELECT 'v_payments_enriched', to_json(enriched) FROM enriched
    UNION ALL SELECT 'v_monthly_kpis', to_json(kpis) FROM kpis
),
-- A plus marks a column that is added up.
layouts(view_name, names) AS (
    VALUES
        ('v_customer_base', ['customer_id', 'signup_date', 'region', 'age_group',
            'acquisition_channel', '+contract_length_months', 'subscription_id',
            'subscription_start_date', '+monthly_fee', 'subscription_status', 'cancellation_date',
            '+is_churned', 'install_date', '+install_delay_days', '+tickets_60d',
            '+avg_resolution_time_hours_60d', '+has_upsell']),
        ('v_payments_enriched', ['payment_id', 'customer_id', 'payment_date', '+amount',
            'payment_status', 'region', 'age_group', 'acquisition_channel',
            '+contract_length_months', 'subscription_id', '+monthly_fee', 'subscription_status',
            'cancellation_date', '+is_churned']),
        ('v_churn_drivers', ['customer_id', 'region', 'age_group', 'acquisition_channel',
            '+contract_length_months', '+install_delay_days', '+tickets_60d',
            '+avg_resolution_time_hours_60d', '+has_upsell', '+monthly_fee', '+is_churned']),
        ('v_monthly_kpis', ['year_month', '+revenue_paid', '+payments_total', '+payments_paid',
            '+churned_customers'])
),
dictionary AS (
    SELECT view_name, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM layouts
)
SELECT view_name, ltrim(name, '+') AS column_name, CAST(place AS INT) AS position,
    count(record) AS row_count,
    count(record) - count(record ->> ltrim(name, '+')) AS null_count,
    CASE WHEN name LIKE '+%'
         THEN coalesce(sum(TRY_CAST(record ->> ltrim(name, '+') AS DOUBLE)), 0) END AS total
FROM dictionary LEFT JOIN records USING (view_name)
GROUP BY view_name, name, place
