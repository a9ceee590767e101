SELECT ticket_id, customer_id, created_date, count(*) AS failed_payments,
    CAST(coalesce(sum(amount), 0) AS DOUBLE) AS failed_amount, max(payment_date) AS last_failed_date
FROM (SELECT DISTINCT * FROM support_tickets WHERE issue_type = 'Billing')
JOIN (SELECT DISTINCT * FROM payments WHERE payment_status = 'failed') USING (customer_id)
WHERE created_date - payment_date BETWEEN 0 AND 7
GROUP BY ALL
