WITH subscribed AS (
    SELECT customer_id,
        CAST(EXISTS (FROM support_tickets x WHERE x.customer_id = c.customer_id) AS INT)
            AS has_ticket,
        CAST(EXISTS (FROM upsells x WHERE x.customer_id = c.customer_id) AS INT) AS has_upsell
    FROM customers c JOIN subscriptions USING (customer_id)
),
buckets AS (
    SELECT customer_id,
        if(installation_delay_days <= 2, 1, if(installation_delay_days <= 5, 2, 3)) AS bucket
    FROM installations
)
SELECT 'table_row_counts' AS report_name, CAST(6 AS BIGINT) AS row_count,
    CAST((SELECT count(*) FROM customers) + (SELECT count(*) FROM subscriptions)
        + (SELECT count(*) FROM installations) + (SELECT count(*) FROM support_tickets)
        + (SELECT count(*) FROM upsells) + (SELECT count(*) FROM payments) AS DOUBLE)
        AS control_total
UNION ALL
SELECT 'kpi_snapshot', 1, count(*) FROM customers
UNION ALL
SELECT 'churn_by_install_delay', count(DISTINCT bucket), count(*)
FROM subscriptions JOIN buckets USING (customer_id)
UNION ALL
SELECT 'churn_by_ticket', count(DISTINCT has_ticket), count(*) FROM subscribed
UNION ALL
SELECT 'churn_by_upsell', count(DISTINCT has_upsell), count(*) FROM subscribed
UNION ALL
SELECT 'churn_driver_matrix', count(DISTINCT (has_ticket, has_upsell, bucket)), count(*)
FROM subscribed JOIN buckets USING (customer_id)
UNION ALL
SELECT 'monthly_revenue', count(*), coalesce(sum(charged), 0)
FROM (SELECT sum(amount) AS charged FROM payments GROUP BY date_trunc('month', payment_date))
UNION ALL
SELECT 'top_lifetime_value', count(*), coalesce(sum(charged), 0)
FROM (
    SELECT sum(amount) AS charged FROM payments GROUP BY customer_id
    ORDER BY charged DESC NULLS LAST LIMIT 20
)
