SELECT DISTINCT o.*, CAST(amount AS DOUBLE) AS upsell_monthly_fee
FROM addon_orders o LEFT JOIN price_rules ON kind = 'addon' AND label = upsell_type
