WITH judged AS (
    SELECT o.*, CAST(amount AS DOUBLE) AS upsell_monthly_fee,
        CASE WHEN amount IS NULL THEN 'unknown_type'
             WHEN NOT EXISTS (FROM customers c WHERE c.customer_id = o.customer_id)
              AND NOT EXISTS (FROM signups s WHERE s.customer_id = o.customer_id)
                 THEN 'unknown_customer'
             WHEN order_date IS NULL THEN 'undated'
             WHEN EXISTS (FROM upsells u
                          WHERE u.customer_id = o.customer_id AND u.upsell_type = o.upsell_type)
                 THEN 'owned' END AS refusal
    FROM (SELECT DISTINCT * FROM addon_orders) o
    LEFT JOIN price_rules ON kind = 'addon' AND label = upsell_type
)
SELECT * EXCLUDE (refusal),
    coalesce(refusal, if(row_number() OVER queue = 1, 'booked', 'duplicate')) AS outcome
FROM judged
WINDOW queue AS (PARTITION BY customer_id, upsell_type, refusal ORDER BY order_date, order_id)
