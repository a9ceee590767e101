WITH RECURSIVE lived AS (
    SELECT customer_id, date_trunc('month', cancellation_date) AS end_month,
        unnest(generate_series(
            date_trunc('month', start_date), least(cancellation_date, DATE '2025-12-31'),
            INTERVAL 1 MONTH
        )) AS month
    FROM subscriptions
),
states AS (
    SELECT l.customer_id, month,
        CASE WHEN month = end_month THEN 'cancelled'
             WHEN bool_or(payment_status = 'failed') THEN 'failed'
             WHEN bool_or(payment_status = 'paid') THEN 'paid'
             ELSE 'idle' END AS state
    FROM lived l
    LEFT JOIN payments p
        ON p.customer_id = l.customer_id AND date_trunc('month', payment_date) = month
    GROUP BY l.customer_id, month, end_month
),
observed AS (
    SELECT a.state AS origin, b.state AS target, count(*) AS n
    FROM states a JOIN states b
        ON b.customer_id = a.customer_id AND b.month = a.month + INTERVAL 1 MONTH
    GROUP BY ALL
),
chain AS (
    SELECT origin, coalesce(target, origin) AS target,
        coalesce(n / sum(n) OVER (PARTITION BY origin), 1) AS chance
    FROM (SELECT unnest(['paid', 'failed', 'idle', 'cancelled']) AS origin)
    LEFT JOIN observed USING (origin)
),
walk AS (
    SELECT origin AS state, 1 AS months_ahead, target, chance FROM chain WHERE origin <> 'cancelled'
    UNION ALL
    SELECT state, months_ahead + 1, chain.target, sum(walk.chance * chain.chance)
    FROM walk JOIN chain ON chain.origin = walk.target
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT state, months_ahead,
    (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM observed WHERE origin = state) AS moves,
    sum(if(target = 'cancelled', chance, 0)) AS cancel_prob
FROM walk
GROUP BY state, months_ahead
