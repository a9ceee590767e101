-- Percentages are rounded in whole numbers, so that exact halves go up.
WITH figures AS (
    SELECT
        (SELECT count(*) FROM customers) AS total,
        (SELECT count(*) FROM subscriptions) AS opened,
        (SELECT count(cancellation_date) FROM subscriptions) AS ended,
        (SELECT sum(installation_delay_days) FROM installations) AS days,
        (SELECT count(installation_delay_days) FROM installations) AS jobs,
        (SELECT count(DISTINCT customer_id) FROM support_tickets) AS callers,
        (SELECT count(DISTINCT customer_id) FROM upsells) AS buyers
)
SELECT total,
    CAST((20000 * ended + opened) // nullif(2 * opened, 0) AS DOUBLE) / 100 AS churn_pct,
    CAST(sign(days) * ((200 * abs(days) + jobs) // nullif(2 * jobs, 0)) AS DOUBLE) / 100
        AS avg_delay,
    CAST((20000 * callers + total) // nullif(2 * total, 0) AS DOUBLE) / 100 AS ticket_rate_pct,
    CAST((20000 * buyers + total) // nullif(2 * total, 0) AS DOUBLE) / 100 AS upsell_rate_pct,
    (SELECT CAST(sum(amount) AS DOUBLE) FROM payments) AS total_revenue
FROM figures
