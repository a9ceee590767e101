WITH addon_fees AS (
    SELECT customer_id, sum(upsell_monthly_fee) AS fees
    FROM (SELECT DISTINCT * FROM upsells)
    GROUP BY customer_id
),
due AS (
    SELECT customer_id, CAST(day AS DATE) AS payment_date, monthly_fee + coalesce(fees, 0) AS amount
    FROM subscriptions LEFT JOIN addon_fees USING (customer_id),
        unnest(generate_series(
            start_date, least(cancellation_date, DATE '2025-12-31'), INTERVAL 30 DAY
        )) AS cycle(day)
)
SELECT row_number() OVER (ORDER BY customer_id, payment_date) AS payment_id,
    customer_id, payment_date, CAST(amount AS DOUBLE) AS amount
FROM due
