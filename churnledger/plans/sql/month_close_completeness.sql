WITH receipts AS (
    SELECT DISTINCT *, unnest([0, 3, 7, 14, 30, 60]) AS days_waited FROM payments
    WHERE payment_status = 'paid' AND payment_date IS NOT NULL AND amount IS NOT NULL
),
timed AS (
    SELECT *, booked_at < last_day(payment_date) + days_waited + 1 AS in_time FROM receipts
)
SELECT strftime(payment_date, '%Y-%m') AS year_month, days_waited,
    count(*) FILTER (NOT in_time) AS payments_outstanding,
    CAST(sum(if(in_time, amount, 0)) AS DOUBLE) AS revenue_booked,
    revenue_booked / nullif(sum(amount), 0) AS booked_share
FROM timed
GROUP BY year_month, days_waited
