WITH contracts AS (
    SELECT *, least(cancellation_date, DATE '2025-12-31') AS served_until FROM subscriptions
),
served AS (
    SELECT customer_id, monthly_fee, served_until, CAST(moment AS DATE) AS day
    FROM contracts,
        unnest(generate_series(start_date, served_until, INTERVAL 1 DAY)) AS calendar(moment)
),
paid AS (
    SELECT customer_id, payment_date + CAST(later AS INTEGER) AS day
    FROM payments, range(30) AS cycle(later)
    WHERE payment_status = 'paid' AND amount > 0
),
unpaid AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY day) AS INTEGER) AS gap
    FROM served ANTI JOIN paid USING (customer_id, day)
)
SELECT customer_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
    CAST(monthly_fee AS DOUBLE) * count(*) / 30 AS unpaid_fees,
    max(day) < served_until AS payments_resumed
FROM unpaid
GROUP BY customer_id, gap, monthly_fee, served_until
