WITH judged AS (
    SELECT DISTINCT *, booked_at >= payment_date + 4 AS is_late,
        if(payment_status = 'paid', amount, 0) AS revenue
    FROM payments
    WHERE payment_date IS NOT NULL
)
SELECT payment_date, (SELECT max(booked_at) FROM payments) >= payment_date + 4 AS is_closed,
    count(*) FILTER (NOT is_late) AS payments_total,
    count(*) FILTER (NOT is_late AND payment_status = 'paid') AS payments_paid,
    CAST(coalesce(sum(revenue) FILTER (NOT is_late), 0) AS DOUBLE) AS revenue_paid,
    count(*) FILTER (is_late) AS late_payments,
    CAST(coalesce(sum(revenue) FILTER (is_late), 0) AS DOUBLE) AS late_revenue
FROM judged
GROUP BY payment_date
