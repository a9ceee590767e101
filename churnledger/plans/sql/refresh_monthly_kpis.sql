WITH booked AS (
    SELECT DISTINCT *, strftime(booked_at, '%Y-%m') AS load_month,
        strftime(payment_date, '%Y-%m') AS year_month
    FROM payments
    WHERE payment_date IS NOT NULL
)
SELECT b.load_month, b.year_month, count(*) FILTER (p.load_month = b.load_month) AS rows_added,
    count(*) AS payments_total, count(*) FILTER (payment_status = 'paid') AS payments_paid,
    CAST(coalesce(sum(amount) FILTER (payment_status = 'paid'), 0) AS DOUBLE) AS revenue_paid,
    b.load_month > b.year_month AS is_restatement
FROM (SELECT DISTINCT load_month, year_month FROM booked) b
JOIN booked p ON p.year_month = b.year_month AND p.load_month <= b.load_month
GROUP BY b.load_month, b.year_month
