WITH recent AS (FROM support_tickets WHERE created_date >= DATE '2025-11-01')
SELECT c.* EXCLUDE (signup_date), installation_delay_days AS install_delay_days,
    (SELECT count(*) FROM recent t WHERE t.customer_id = c.customer_id) AS tickets_60d,
    (SELECT avg(resolution_time_hours) FROM recent t WHERE t.customer_id = c.customer_id)
        AS avg_resolution_time_hours_60d,
    CAST(EXISTS (FROM upsells x WHERE x.customer_id = c.customer_id) AS INT) AS has_upsell,
    CAST(monthly_fee AS DOUBLE) AS monthly_fee,
    CAST(cancellation_date IS NOT NULL AS INT) AS is_churned
FROM customers c
LEFT JOIN subscriptions USING (customer_id)
LEFT JOIN installations USING (customer_id)
