WITH receipts AS (
    SELECT DISTINCT * FROM payments
    WHERE payment_status = 'paid' AND payment_date IS NOT NULL AND amount IS NOT NULL
),
service AS (
    SELECT amount, served, payment_date + CAST(served AS INT) AS day
    FROM receipts, range(30) AS days(served)
)
SELECT strftime(day, '%Y-%m') AS year_month,
    CAST(sum(if(served = 0, amount, 0)) AS DOUBLE) AS collected, sum(amount) / 30 AS recognized,
    sum(if(day = last_day(day), amount * (29 - served), 0)) / 30 AS deferred
FROM service
GROUP BY ALL
