WITH spans AS (
    SELECT *,
        CASE WHEN start_date IS NOT NULL AND contract_length_months IS NOT NULL
             THEN least(30 * CAST(contract_length_months AS BIGINT),
                        DATE '2025-12-31' - start_date) END AS max_days
    FROM subscriptions JOIN customers USING (customer_id)
)
SELECT subscription_id, customer_id, start_date + 30 AS window_start,
    start_date + CAST(max_days AS INT) AS window_end, CAST(max_days AS INT) AS max_days,
    coalesce(max_days > 30, false) AS eligible
FROM spans
