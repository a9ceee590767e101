WITH months AS (
    SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))
        AS DATE) AS month
),
days AS (SELECT month - 1 AS day FROM months UNION SELECT last_day(month) FROM months),
live AS (
    SELECT day, s.customer_id,
        coalesce(any_value(monthly_fee), 0) + coalesce(sum(upsell_monthly_fee), 0) AS worth
    FROM days
    JOIN subscriptions s ON start_date <= day AND coalesce(cancellation_date > day, true)
    LEFT JOIN (SELECT DISTINCT * FROM upsells) u
        ON u.customer_id = s.customer_id AND upsell_date <= day
    GROUP BY day, s.customer_id
),
paired AS (
    FROM (SELECT day + 1 AS month, customer_id, worth AS opening FROM live)
    FULL JOIN (
        SELECT CAST(date_trunc('month', day) AS DATE) AS month, customer_id, worth AS closing
        FROM live
    ) USING (month, customer_id)
)
SELECT strftime(month, '%Y-%m') AS year_month,
    CAST(coalesce(sum(opening), 0) AS DOUBLE) AS opening_mrr,
    CAST(coalesce(sum(closing) FILTER (opening IS NULL), 0) AS DOUBLE) AS new_mrr,
    CAST(coalesce(sum(closing - opening), 0) AS DOUBLE) AS expansion_mrr,
    CAST(coalesce(sum(opening) FILTER (closing IS NULL), 0) AS DOUBLE) AS churned_mrr,
    CAST(coalesce(sum(closing), 0) AS DOUBLE) AS closing_mrr,
    (closing_mrr - new_mrr) / nullif(opening_mrr, 0) AS net_retention
FROM months LEFT JOIN paired USING (month)
GROUP BY month
