WITH days AS (SELECT DATE '2024-01-01' + CAST(range AS INT) AS day FROM range(731))
SELECT day, region, count(*) FILTER (start_date = day) AS started,
    count(*) FILTER (cancellation_date = day) AS cancelled,
    count(*) FILTER (start_date <= day AND coalesce(cancellation_date > day, true)) AS active
FROM subscriptions LEFT JOIN customers USING (customer_id), days
WHERE start_date IS NOT NULL AND coalesce(cancellation_date > start_date, true)
GROUP BY ALL
