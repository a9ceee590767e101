SELECT strftime(payment_date, '%Y-%m') AS year_month, region, count(*) AS payments_total,
    count(*) FILTER (payment_status = 'paid') AS payments_paid,
    count(*) FILTER (payment_status = 'failed') AS payments_failed,
    CAST(coalesce(sum(amount) FILTER (payment_status = 'paid'), 0) AS DOUBLE) AS revenue_paid
FROM (SELECT DISTINCT * FROM payments) LEFT JOIN customers USING (customer_id)
WHERE payment_date IS NOT NULL
GROUP BY ALL
