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
capped AS (
    SELECT *, least(delay, max_delay) AS cap,
        CAST(1 / (1 + exp(-(
            -2.1 + 0.75 * least(greatest(cap / 10, 0), 3) + 0.55 * least(tickets / 3, 2)
            + if(cap > 7, 0.35, 0) + if(fees > 0, 0, 0.20)
        ))) AS DECIMAL(7, 6)) AS q
    FROM (SELECT *, unnest([2, 5, 7]) AS max_delay FROM scored)
)
SELECT max_delay, region, count(*) AS customers, count(*) FILTER (delay > max_delay) AS affected,
    CAST(sum(p) AS DOUBLE) AS expected_churn, CAST(sum(p - q) AS DOUBLE) AS customers_kept,
    CAST(sum((p - q) * coalesce(monthly_fee, 0)) AS DOUBLE) AS fees_kept
FROM capped
GROUP BY ALL
