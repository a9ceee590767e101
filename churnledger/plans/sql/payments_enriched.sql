SELECT payment_id, customer_id, payment_date, CAST(amount AS DOUBLE) AS amount, payment_status,
    region, age_group, acquisition_channel, contract_length_months, subscription_id,
    CAST(monthly_fee AS DOUBLE) AS monthly_fee, status AS subscription_status, cancellation_date,
    CAST(cancellation_date IS NOT NULL AS INT) AS is_churned
FROM payments
LEFT JOIN (FROM customers FULL JOIN subscriptions USING (customer_id)) USING (customer_id)
