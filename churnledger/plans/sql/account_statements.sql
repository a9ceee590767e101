WITH lines AS (
    SELECT DISTINCT payment_id, customer_id, payment_date,
        if(payment_status = 'paid', coalesce(amount, 0), 0) AS paid
    FROM payments
    WHERE customer_id IS NOT NULL AND payment_date IS NOT NULL
)
SELECT payment_id, customer_id, payment_date, row_number() OVER in_order AS line_no,
    CAST(paid AS DOUBLE) AS paid_amount, CAST(sum(paid) OVER in_order AS DOUBLE) AS paid_to_date,
    CAST(sum(paid) OVER last_90_days AS DOUBLE) AS paid_last_90d
FROM lines
WINDOW in_order AS (PARTITION BY customer_id ORDER BY payment_date, payment_id),
    last_90_days AS (PARTITION BY customer_id ORDER BY payment_date
                     RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW)
