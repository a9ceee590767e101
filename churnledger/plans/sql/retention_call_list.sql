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
)
SELECT customer_id, region,
    CAST(row_number() OVER (PARTITION BY region ORDER BY p * (monthly_fee + fees) DESC, customer_id)
        AS INT) AS call_rank,
    CAST(p AS DOUBLE) AS churn_prob, CAST(monthly_fee + fees AS DOUBLE) AS total_monthly_fee,
    CAST(p * (monthly_fee + fees) AS DOUBLE) AS revenue_at_risk
FROM scored
WHERE monthly_fee IS NOT NULL AND cancellation_date IS NULL
QUALIFY call_rank <= 100
