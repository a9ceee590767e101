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
SELECT subscription_id, customer_id, start_date, CAST(monthly_fee AS DOUBLE) AS monthly_fee,
    status, cancellation_date, change_id AS last_change_id
FROM merged
