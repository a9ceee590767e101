WITH receipts AS (
    SELECT DISTINCT * FROM payments
    WHERE payment_status = 'paid' AND payment_date IS NOT NULL AND amount IS NOT NULL
),
months AS (
    SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))
        AS DATE) AS month
),
cells AS (
    SELECT region, month, sum(if(date_trunc('month', payment_date) = month, amount, 0)) AS paid
    FROM receipts LEFT JOIN customers USING (customer_id), months
    WHERE year(payment_date) IN (2024, 2025)
    GROUP BY ALL
)
SELECT region, strftime(month, '%Y-%m') AS year_month, CAST(paid AS DOUBLE) AS revenue_paid,
    (paid - lag(paid) OVER w) / nullif(lag(paid) OVER w, 0) AS mom_growth,
    (paid - lag(paid, 12) OVER w) / nullif(lag(paid, 12) OVER w, 0) AS yoy_growth,
    CAST(sum(paid) OVER (PARTITION BY region, year(month) ORDER BY month) AS DOUBLE) AS year_to_date
FROM cells
WINDOW w AS (PARTITION BY region ORDER BY month)
