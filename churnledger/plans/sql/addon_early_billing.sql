SELECT upsell_id, customer_id, count(*) AS early_charges,
    CAST(sum(upsell_monthly_fee) AS DOUBLE) AS early_amount,
    coalesce(upsell_date > cancellation_date, false) AS after_cancellation
FROM (SELECT DISTINCT * FROM upsells) JOIN subscriptions USING (customer_id),
    unnest(generate_series(
        start_date, least(cancellation_date, DATE '2025-12-31'), INTERVAL 30 DAY
    )) AS cycle(day)
WHERE upsell_monthly_fee > 0 AND day < upsell_date
GROUP BY ALL
