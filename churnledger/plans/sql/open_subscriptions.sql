WITH quotes AS (
    SELECT s.*,
        CASE WHEN s.base_fee + r.amount + c.amount IS NOT NULL
             THEN least(greatest(s.base_fee + r.amount + c.amount, 19.90), 69.90) END AS fee
    FROM (SELECT DISTINCT * FROM signups) s
    LEFT JOIN price_rules r ON r.kind = 'region' AND r.label = s.region
    LEFT JOIN price_rules c ON c.kind = 'channel' AND c.label = s.acquisition_channel
)
SELECT customer_id AS subscription_id, customer_id, signup_date AS start_date,
    CAST(fee AS DOUBLE) AS monthly_fee, 'active' AS status, CAST(NULL AS DATE) AS cancellation_date
FROM quotes
