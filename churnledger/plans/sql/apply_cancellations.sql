WITH first_requests AS (
    SELECT customer_id, request_id, window_frac
    FROM cancellation_requests
    WHERE window_frac BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY request_id) = 1
),
spans AS (
    SELECT *,
        CASE WHEN start_date IS NOT NULL AND contract_length_months IS NOT NULL
             THEN least(30 * CAST(contract_length_months AS BIGINT),
                        DATE '2025-12-31' - start_date) END AS max_days
    FROM subscriptions LEFT JOIN customers USING (customer_id)
)
SELECT subscription_id, s.customer_id, start_date, CAST(monthly_fee AS DOUBLE) AS monthly_fee,
    if(request_id IS NULL, status, 'cancelled') AS status,
    coalesce(cancellation_date, start_date + CAST(floor(30 + window_frac * (max_days - 30)) AS INT))
        AS cancellation_date,
    request_id
FROM spans s
LEFT JOIN first_requests r
    ON r.customer_id = s.customer_id AND s.cancellation_date IS NULL AND s.max_days > 30
