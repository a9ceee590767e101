WITH worths AS (
    SELECT customer_id, coalesce(sum(amount) FILTER (payment_status = 'paid'), 0) AS worth
    FROM customers LEFT JOIN (SELECT DISTINCT * FROM payments) USING (customer_id)
    GROUP BY customer_id
),
ranked AS (
    SELECT worth,
        10 * (row_number() OVER (ORDER BY worth DESC, customer_id) - 1) // count(*) OVER () + 1
            AS tenth
    FROM worths
)
SELECT CAST(tenth AS INT) AS decile, count(*) AS customers,
    CAST(min(worth) AS DOUBLE) AS min_value, CAST(max(worth) AS DOUBLE) AS max_value,
    CAST(sum(worth) AS DOUBLE) AS total_value,
    sum(sum(worth)) OVER (ORDER BY tenth) / nullif(sum(sum(worth)) OVER (), 0) AS cumulative_share
FROM ranked
GROUP BY tenth
