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
spans AS (
    SELECT DISTINCT ticket_id, customer_id, CAST(created_date AS TIMESTAMP) AS opens,
        least(TIMESTAMP '2026-01-01', CASE WHEN resolved_flag THEN opens + to_seconds(
            round(3600 * CAST(least(greatest(resolution_time_hours, 0), 1e8) AS DECIMAL(20, 10)))
        ) END) AS closes
    FROM support_tickets
    WHERE created_date IS NOT NULL
),
clipped AS (
    SELECT DISTINCT customer_id, payment_date, amount,
        epoch(greatest(opens, payment_date)) AS since, epoch(least(closes, payment_date + 30)) AS till
    FROM spans JOIN due USING (customer_id)
    WHERE since < till
),
marked AS (
    SELECT *, coalesce(since > max(till) OVER (
        PARTITION BY customer_id, payment_date ORDER BY since, till
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS begins
    FROM clipped
),
numbered AS (
    SELECT *, count_if(begins) OVER (PARTITION BY customer_id, payment_date ORDER BY since, till)
        AS spell
    FROM marked
),
joined AS (
    SELECT customer_id, payment_date, amount, max(till) - min(since) AS seconds
    FROM numbered
    GROUP BY customer_id, payment_date, amount, spell
)
SELECT customer_id, payment_date AS charge_date, count(*) AS spells,
    sum(seconds) / 3600 AS open_hours, max(seconds) / 3600 AS longest_hours,
    CAST(amount AS DOUBLE) * open_hours / 720 AS credit
FROM joined
GROUP BY customer_id, payment_date, amount
