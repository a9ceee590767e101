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
        CASE WHEN delay IS NOT NULL THEN
            -2.1 + 0.75 * least(greatest(delay / 10, 0), 3) + 0.55 * least(tickets / 3, 2)
            + if(delay > 7, 0.35, 0) + if(fees > 0, 0, 0.20)
        END AS z
    FROM factors
)
SELECT customer_id, tickets AS tickets_first_60d, if(fees > 0, 1, 0) AS has_upsell,
    round(z, 6) AS churn_logit, round(1 / (1 + exp(-z)), 6) AS churn_prob
FROM scored
