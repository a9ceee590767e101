-- Percentages are rounded in whole numbers, so that exact halves go up.
WITH installed AS (
    SELECT *,
        CAST(EXISTS (FROM support_tickets x WHERE x.customer_id = c.customer_id) AS INT)
            AS has_ticket,
        CAST(EXISTS (FROM upsells x WHERE x.customer_id = c.customer_id) AS INT) AS has_upsell,
        if(installation_delay_days <= 2, '0–2', if(installation_delay_days <= 5, '3–5', '6+'))
            AS delay_bucket
    FROM customers c JOIN subscriptions USING (customer_id) JOIN installations USING (customer_id)
)
SELECT has_ticket, has_upsell, delay_bucket, count(*) AS customers,
    CAST((20000 * count(cancellation_date) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
        AS churn_rate_pct
FROM installed
GROUP BY ALL
ORDER BY churn_rate_pct DESC, has_ticket, has_upsell, delay_bucket
