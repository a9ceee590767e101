WITH addon_fees AS (
    SELECT customer_id, sum(upsell_monthly_fee) AS fees
    FROM (SELECT DISTINCT * FROM upsells)
    GROUP BY customer_id
),
factors AS (
    SELECT c.*, i.installation_delay_days AS delay, coalesce(f.fees, 0) AS fees,
        (SELECT count(DISTINCT t.ticket_id) FROM support_tickets t
         WHERE t.customer_id = c.customer_id
           AND t.created_date - c.signup_date BETWEEN 0 AND 60) AS tickets
    FROM customers c
    LEFT JOIN installations i ON i.customer_id = c.customer_id
    LEFT JOIN addon_fees f ON f.customer_id = c.customer_id
),
scored AS (
    SELECT *,
        CAST(1 / (1 + exp(-(
            -2.1 + 0.75 * least(greatest(delay / 10, 0), 3) + 0.55 * least(tickets / 3, 2)
            + if(delay > 7, 0.35, 0) + if(fees > 0, 0, 0.20)
        ))) AS DECIMAL(7, 6)) AS p
    FROM factors JOIN subscriptions USING (customer_id)
    WHERE delay IS NOT NULL
),
cells AS (
    SELECT strftime(signup_date, '%Y-Q') || quarter(signup_date) AS signup_quarter, p,
        CAST(cancellation_date IS NOT NULL AS INT) AS y, count(*) AS n
    FROM scored
    WHERE signup_date IS NOT NULL
    GROUP BY ALL
),
ranking AS (
    SELECT signup_quarter, sum(a.n * b.n * (1 + sign(a.p - b.p)) / 2) / sum(a.n * b.n) AS auc
    FROM cells a JOIN cells b USING (signup_quarter)
    WHERE a.y = 1 AND b.y = 0
    GROUP BY ALL
)
SELECT signup_quarter, CAST(sum(n) AS BIGINT) AS customers, CAST(sum(n * y) AS BIGINT) AS churned,
    auc, sum(n * (p - y) ** 2) / sum(n) AS brier
FROM cells LEFT JOIN ranking USING (signup_quarter)
GROUP BY ALL
