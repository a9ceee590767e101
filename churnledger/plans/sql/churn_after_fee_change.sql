WITH timeline AS (
    SELECT subscription_id, TIMESTAMP '-infinity' AS changed_at, monthly_fee AS fee,
        cancellation_date AS ends
    FROM subscriptions
    UNION ALL
    SELECT subscription_id, changed_at, if(is_delete, NULL, monthly_fee),
        if(is_delete, NULL, cancellation_date)
    FROM subscription_changes
    QUALIFY row_number() OVER (PARTITION BY subscription_id, changed_at ORDER BY change_id DESC) = 1
),
moves AS (
    SELECT subscription_id, ends, CAST(changed_at AS DATE) AS day,
        fee - lag(fee) OVER in_order AS step,
        lag(ends) OVER in_order AS ended_before,
        lead(ends IGNORE NULLS) OVER in_order AS next_end
    FROM timeline
    WINDOW in_order AS (PARTITION BY subscription_id ORDER BY changed_at)
)
SELECT CASE sign(step) WHEN 1 THEN 'raised' WHEN -1 THEN 'cut' ELSE 'unchanged' END AS direction,
    count(*) AS changes, avg(step) AS avg_fee_change,
    count(*) FILTER (cancellation_date <= day + 90 OR next_end <= day + 90) AS followed_by_churn,
    followed_by_churn / changes AS churn_rate
FROM moves LEFT JOIN subscriptions USING (subscription_id)
WHERE step IS NOT NULL AND ends IS NULL AND day + 90 <= DATE '2025-12-31'
  AND coalesce(cancellation_date > day, true) AND coalesce(ended_before > day, true)
  AND coalesce(next_end >= day, true)
GROUP BY direction
