WITH attempts AS (
    SELECT DISTINCT * FROM payments
    WHERE payment_status IN ('paid', 'failed')
      AND customer_id IS NOT NULL AND payment_date IS NOT NULL
),
runs AS (
    SELECT *,
        count(*) FILTER (payment_status = 'paid')
            OVER (PARTITION BY customer_id ORDER BY payment_date DESC, payment_id DESC)
            AS paid_later
    FROM attempts
)
SELECT first(payment_id ORDER BY payment_date, payment_id) AS first_payment_id, customer_id,
    min(payment_date) AS first_date, max(payment_date) AS last_date, count(*) AS failures,
    CAST(coalesce(sum(amount), 0) AS DOUBLE) AS failed_amount, paid_later = 0 AS is_open
FROM runs
WHERE payment_status = 'failed'
GROUP BY customer_id, paid_later
HAVING count(*) >= 2
