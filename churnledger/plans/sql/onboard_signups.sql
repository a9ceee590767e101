WITH quotes AS (
    SELECT s.*,
        CASE WHEN s.base_fee + r.amount + c.amount IS NOT NULL
             THEN least(greatest(s.base_fee + r.amount + c.amount, 19.90), 69.90) END AS fee
    FROM (SELECT DISTINCT * FROM signups) s
    LEFT JOIN price_rules r ON r.kind = 'region' AND r.label = s.region
    LEFT JOIN price_rules c ON c.kind = 'channel' AND c.label = s.acquisition_channel
),
judged AS (
    SELECT *,
        CASE WHEN customer_id IN (SELECT customer_id FROM customers)
               OR customer_id IN (SELECT customer_id FROM subscriptions)
               OR customer_id IN (SELECT subscription_id FROM subscriptions) THEN 'exists'
             WHEN signup_date IS NULL THEN 'undated'
             WHEN fee IS NULL THEN 'unpriced'
             ELSE 'opened' END AS outcome
    FROM quotes
)
SELECT customer_id, outcome, CAST(fee AS DOUBLE) AS monthly_fee,
    if(outcome = 'opened', customer_id, NULL) AS subscription_id,
    if(outcome = 'opened', signup_date, NULL) AS start_date,
    if(outcome = 'opened', 'active', NULL) AS status
FROM judged
