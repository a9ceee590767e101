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
),
attempts AS (
    SELECT DISTINCT * FROM payments
    WHERE payment_status IN ('paid', 'failed')
      AND customer_id IS NOT NULL AND payment_date IS NOT NULL
),
recorded AS (
    SELECT customer_id, payment_date, count(*) AS tries, sum(amount) AS charged
    FROM attempts
    GROUP BY ALL
)
SELECT customer_id, payment_date,
    CASE WHEN tries IS NULL THEN 'missing'
         WHEN due.customer_id IS NULL THEN 'unexpected'
         WHEN tries > 1 THEN 'multiple'
         WHEN (amount = charged) IS NOT TRUE THEN 'wrong_amount' END AS issue,
    CAST(amount AS DOUBLE) AS expected_amount, coalesce(tries, 0) AS attempts,
    CAST(charged AS DOUBLE) AS charged_amount
FROM due FULL JOIN recorded USING (customer_id, payment_date)
WHERE issue IS NOT NULL
