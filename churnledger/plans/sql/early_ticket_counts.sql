SELECT c.customer_id, count(DISTINCT t.ticket_id) AS tickets_first_60d
FROM customers c
LEFT JOIN support_tickets t
    ON t.customer_id = c.customer_id AND t.created_date - c.signup_date BETWEEN 0 AND 60
GROUP BY ALL
