-- Percentages are rounded in whole numbers, so that exact halves go up.
SELECT
    if(installation_delay_days <= 2, '0–2', if(installation_delay_days <= 5, '3–5', '6+'))
        || ' days' AS delay_group,
    count(*) AS customers,
    CAST((20000 * count(cancellation_date) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
        AS churn_rate_pct
FROM subscriptions JOIN installations USING (customer_id)
GROUP BY ALL
ORDER BY churn_rate_pct DESC, delay_group
