SELECT strftime(upsell_date, '%Y-%m') AS year_month, upsell_type, count(*) AS sold,
    count(*) FILTER (upsell_monthly_fee < amount) AS discounted,
    count(*) FILTER (upsell_monthly_fee <= 0) AS given_away,
    CAST(sum(amount - least(amount, upsell_monthly_fee)) AS DOUBLE) AS monthly_fees_forgone,
    monthly_fees_forgone / nullif(sum(amount), 0) AS discount_rate
FROM (SELECT DISTINCT * FROM upsells)
JOIN price_rules ON kind = 'addon' AND label = upsell_type
WHERE upsell_date IS NOT NULL AND upsell_monthly_fee IS NOT NULL
GROUP BY year_month, upsell_type
