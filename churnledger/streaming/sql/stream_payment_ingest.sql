SELECT DISTINCT payment_id, customer_id, payment_date, CAST(amount AS DOUBLE) AS amount,
    payment_status,
    CASE WHEN customer_id IS NULL THEN 'no_customer'
         WHEN payment_date IS NULL THEN 'no_date'
         WHEN amount IS NULL THEN 'no_amount'
         WHEN payment_status IN ('paid', 'failed') THEN 'accepted'
         ELSE 'bad_status' END AS outcome
FROM payments
