SELECT customer_id, CAST(sum(amount) AS DOUBLE) AS lifetime_value
FROM payments
GROUP BY ALL
ORDER BY sum(amount) DESC NULLS LAST, customer_id NULLS LAST
LIMIT 20
