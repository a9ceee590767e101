WITH receipts AS (
    SELECT DISTINCT * FROM payments
    WHERE payment_status = 'paid' AND payment_date IS NOT NULL AND amount IS NOT NULL
)
SELECT payment_id, customer_id, payment_date, CAST(amount AS DOUBLE) AS amount,
    lag(payment_id) OVER alike AS previous_payment_id,
    CAST(payment_date - lag(payment_date) OVER alike AS INT) AS days_apart
FROM receipts
WHERE amount > 0 AND customer_id IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, amount ORDER BY payment_date, payment_id)
QUALIFY days_apart <= 3
