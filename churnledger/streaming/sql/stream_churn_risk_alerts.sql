WITH addon_fees AS (
    SELECT customer_id, sum(upsell_monthly_fee) AS fees
    FROM (SELECT DISTINCT * FROM upsells)
    GROUP BY customer_id
),
early AS (
    SELECT customer_id, created_date, installation_delay_days AS delay, fees,
        count(*) OVER (PARTITION BY customer_id ORDER BY created_date) AS tickets
    FROM (SELECT DISTINCT * FROM support_tickets)
    JOIN customers USING (customer_id)
    JOIN installations USING (customer_id)
    LEFT JOIN addon_fees USING (customer_id)
    WHERE created_date - signup_date BETWEEN 0 AND 60 AND installation_delay_days IS NOT NULL
),
scored AS (
    SELECT *,
        CAST(1 / (1 + exp(-(
            -2.1 + 0.75 * least(greatest(delay / 10, 0), 3) + 0.55 * least(tickets / 3, 2)
            + if(delay > 7, 0.35, 0) + if(fees > 0, 0, 0.20)
        ))) AS DECIMAL(7, 6)) AS p
    FROM early
)
SELECT customer_id, min(created_date) AS alert_date, max(tickets) AS tickets_first_60d,
    CAST(max(p) AS DOUBLE) AS churn_prob
FROM scored
WHERE p >= 0.3
GROUP BY customer_id
