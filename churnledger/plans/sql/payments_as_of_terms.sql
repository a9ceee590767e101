WITH day_ends AS (
    SELECT *, CAST(changed_at AS DATE) AS day
    FROM subscription_changes
    QUALIFY row_number()
        OVER (PARTITION BY customer_id, day ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT p.payment_id, p.customer_id, p.payment_date,
    CASE WHEN c.is_delete THEN 'deleted' WHEN NOT c.is_delete THEN 'change'
         WHEN s.subscription_id IS NOT NULL THEN 'stored' ELSE 'none' END AS terms_source,
    c.change_id,
    CAST(CASE terms_source WHEN 'change' THEN c.monthly_fee WHEN 'stored' THEN s.monthly_fee END
        AS DOUBLE) AS monthly_fee,
    CASE terms_source WHEN 'change' THEN c.status WHEN 'stored' THEN s.status END AS status
FROM (SELECT DISTINCT * FROM payments) p
ASOF LEFT JOIN day_ends c ON p.customer_id = c.customer_id AND p.payment_date >= c.day
LEFT JOIN subscriptions s ON s.customer_id = p.customer_id
