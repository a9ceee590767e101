WITH attempts AS (
    SELECT DISTINCT * FROM payments
    WHERE payment_status IN ('paid', 'failed')
      AND customer_id IS NOT NULL AND payment_date IS NOT NULL
)
SELECT f.payment_id, f.customer_id, f.payment_date, CAST(f.amount AS DOUBLE) AS amount,
    p.payment_id AS recovered_by, CAST(p.payment_date - f.payment_date AS INT) AS days_to_recover
FROM attempts f
LEFT JOIN attempts p
    ON p.customer_id = f.customer_id AND p.amount = f.amount AND p.payment_status = 'paid'
    AND (p.payment_date, p.payment_id) > (f.payment_date, f.payment_id)
    AND p.payment_date <= f.payment_date + 14
WHERE f.payment_status = 'failed' AND f.amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.payment_id ORDER BY p.payment_date, p.payment_id) = 1
