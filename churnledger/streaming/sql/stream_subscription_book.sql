WITH winners AS (
    FROM subscription_changes
    QUALIFY row_number()
        OVER (PARTITION BY subscription_id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    FROM subscriptions ANTI JOIN winners USING (subscription_id)
    UNION ALL BY NAME
    FROM winners WHERE NOT is_delete
)
SELECT region, status, count(*) AS subscriptions,
    CAST(coalesce(sum(monthly_fee), 0) AS DOUBLE) AS monthly_fees
FROM merged LEFT JOIN customers USING (customer_id)
GROUP BY ALL
