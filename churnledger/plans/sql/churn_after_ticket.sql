SELECT issue_type, resolved_flag, count(DISTINCT ticket_id) AS tickets,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (cancellation_date <= created_date + 30) AS lost_customers,
    lost_customers / count(DISTINCT customer_id) AS loss_rate
FROM support_tickets JOIN subscriptions USING (customer_id)
WHERE created_date BETWEEN start_date AND least(cancellation_date, DATE '2025-12-01')
GROUP BY issue_type, resolved_flag
