WITH quotes AS (
    SELECT s.*,
        CASE WHEN s.base_fee + r.amount + c.amount IS NOT NULL
             THEN least(greatest(s.base_fee + r.amount + c.amount, 19.90), 69.90) END AS fee
    FROM (SELECT DISTINCT * FROM signups) s
    LEFT JOIN price_rules r ON r.kind = 'region' AND r.label = s.region
    LEFT JOIN price_rules c ON c.kind = 'channel' AND c.label = s.acquisition_channel
),
delays AS (
    SELECT customer_id,
        CAST(round_even(least(greatest(raw_delay_days, 0), 30), 0) AS INT) AS delay,
        round(least(greatest(0.95 - delay / 60, 0.75), 0.97), 6) AS success_prob,
        round(least(greatest(0.22 + delay / 80, 0.05), 0.75), 6) AS ticket_prob,
        round(1 / (1 + exp(2.1 - 0.75 * delay / 10 - if(delay > 7, 0.35, 0) - 0.20)), 6)
            AS churn_prob
    FROM quotes
    WHERE raw_delay_days IS NOT NULL
)
SELECT customer_id, CAST(fee AS DOUBLE) AS monthly_fee, delay AS installation_delay_days,
    success_prob, ticket_prob, churn_prob,
    if(signup_date <= '2025-12-31', (DATE '2025-12-31' - signup_date) // 30 + 1, 0) AS charges,
    signup_date + CAST(30 * (nullif(charges, 0) - 1) AS INT) AS last_charge_date
FROM quotes LEFT JOIN delays USING (customer_id)
