WITH owned AS (
    SELECT customer_id, upsell_type AS label, min(upsell_date) AS bought, true AS owns
    FROM upsells
    GROUP BY ALL
)
SELECT acquisition_channel, label AS upsell_type, count(*) AS customers, count(owns) AS adopters,
    count(owns) / count(*) AS attach_rate, avg(bought - signup_date) AS avg_days_to_buy
FROM customers JOIN price_rules ON kind = 'addon' LEFT JOIN owned USING (customer_id, label)
GROUP BY ALL
