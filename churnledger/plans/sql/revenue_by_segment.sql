WITH receipts AS (
    SELECT DISTINCT * FROM payments
    WHERE payment_status = 'paid' AND payment_date IS NOT NULL AND amount IS NOT NULL
)
SELECT
    CASE grouping(year_month, region, acquisition_channel)
        WHEN 0 THEN 'channel' WHEN 1 THEN 'region' WHEN 3 THEN 'month' ELSE 'total' END AS level,
    year_month, region, acquisition_channel, count(*) AS payments,
    CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue_paid,
    count(DISTINCT customer_id) AS payers, revenue_paid / nullif(payers, 0) AS revenue_per_payer
FROM (SELECT *, strftime(payment_date, '%Y-%m') AS year_month FROM receipts)
LEFT JOIN customers USING (customer_id)
GROUP BY ROLLUP (year_month, region, acquisition_channel)
