SELECT *,
    row_number() OVER (ORDER BY customer_id NULLS LAST, payment_date NULLS LAST, payment_id)
        AS row_id
FROM (SELECT DISTINCT payment_id, customer_id, payment_date FROM payments)
