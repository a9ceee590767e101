SELECT strftime(payment_date, '%Y-%m') AS month, CAST(sum(amount) AS DOUBLE) AS monthly_revenue,
    count(DISTINCT customer_id) AS paying_customers
FROM payments
GROUP BY ALL
ORDER BY ALL NULLS FIRST
