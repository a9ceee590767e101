WITH addon_fees AS (
    SELECT customer_id, sum(upsell_monthly_fee) AS fees
    FROM (SELECT DISTINCT * FROM upsells)
    GROUP BY customer_id
)
SELECT customer_id, CAST(coalesce(fees, 0) AS DOUBLE) AS upsell_fee,
    if(fees > 0, 1, 0) AS has_upsell,
    CAST(monthly_fee + coalesce(fees, 0) AS DOUBLE) AS total_monthly_fee
FROM customers
LEFT JOIN addon_fees USING (customer_id)
LEFT JOIN subscriptions USING (customer_id)
