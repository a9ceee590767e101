SELECT m.*,
    (SELECT count(*) FROM subscriptions WHERE strftime(cancellation_date, '%Y-%m') = m.year_month)
        AS churned_customers
FROM (
    SELECT strftime(payment_date, '%Y-%m') AS year_month,
        CAST(coalesce(sum(amount) FILTER (payment_status = 'paid'), 0) AS DOUBLE) AS revenue_paid,
        count(*) AS payments_total, count(*) FILTER (payment_status = 'paid') AS payments_paid
    FROM payments
    GROUP BY ALL
) m
