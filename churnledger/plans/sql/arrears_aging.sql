WITH addon_fees AS (
    SELECT customer_id, sum(upsell_monthly_fee) AS fees
    FROM (SELECT DISTINCT * FROM upsells)
    GROUP BY customer_id
),
due AS (
    SELECT customer_id, CAST(day AS DATE) AS payment_date, monthly_fee + coalesce(fees, 0) AS amount
    FROM subscriptions LEFT JOIN addon_fees USING (customer_id),
        unnest(generate_series(
            start_date, least(cancellation_date, DATE '2025-12-31'), INTERVAL 30 DAY
        )) AS cycle(day)
),
receipts AS (
    SELECT DISTINCT * FROM payments
    WHERE payment_status = 'paid' AND payment_date IS NOT NULL AND amount IS NOT NULL
),
credits AS (
    SELECT customer_id, sum(amount) AS credit
    FROM receipts
    WHERE payment_date <= DATE '2025-12-31'
    GROUP BY customer_id
),
settled AS (
    SELECT customer_id, payment_date, DATE '2025-12-31' - payment_date AS age,
        least(amount, sum(amount) OVER oldest_first - greatest(credit, 0)) AS unpaid
    FROM due LEFT JOIN credits USING (customer_id)
    WHERE amount > 0
    WINDOW oldest_first AS (PARTITION BY customer_id ORDER BY payment_date)
)
SELECT customer_id, CAST(sum(unpaid) AS DOUBLE) AS balance, min(payment_date) AS oldest_due,
    CAST(sum(if(age <= 30, unpaid, 0)) AS DOUBLE) AS days_0_30,
    CAST(sum(if(age BETWEEN 31 AND 60, unpaid, 0)) AS DOUBLE) AS days_31_60,
    CAST(sum(if(age BETWEEN 61 AND 90, unpaid, 0)) AS DOUBLE) AS days_61_90,
    CAST(sum(if(age > 90, unpaid, 0)) AS DOUBLE) AS days_over_90
FROM settled
WHERE unpaid > 0
GROUP BY customer_id
