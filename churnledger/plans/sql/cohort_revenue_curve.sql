WITH receipts AS (
    SELECT DISTINCT * FROM payments
    WHERE payment_status = 'paid' AND payment_date IS NOT NULL AND amount IS NOT NULL
),
members AS (
    SELECT customer_id, acquisition_channel, date_trunc('month', signup_date) AS cohort,
        CAST(unnest(range(date_diff('month', signup_date, DATE '2025-12-31') + 1)) AS INT)
            AS month_offset
    FROM customers
),
cells AS (
    SELECT strftime(cohort, '%Y-%m') AS cohort_month, acquisition_channel, month_offset,
        count(DISTINCT m.customer_id) AS cohort_size, coalesce(sum(amount), 0) AS paid
    FROM members m
    LEFT JOIN receipts r ON r.customer_id = m.customer_id
        AND date_trunc('month', payment_date) = cohort + to_months(month_offset)
    GROUP BY ALL
)
SELECT * EXCLUDE (paid), CAST(paid AS DOUBLE) AS revenue_paid,
    sum(paid) OVER (PARTITION BY cohort_month, acquisition_channel ORDER BY month_offset)
        / cohort_size AS cumulative_per_customer
FROM cells
