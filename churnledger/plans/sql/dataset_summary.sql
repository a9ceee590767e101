WITH sizes AS (SELECT
    (SELECT count(*) FROM customers) AS customers,
    (SELECT count(*) FROM subscriptions) AS subscriptions,
    (SELECT count(*) FROM installations) AS installations,
    (SELECT count(*) FROM support_tickets) AS support_tickets,
    (SELECT count(*) FROM upsells) AS upsells,
    (SELECT count(*) FROM payments) AS payments
)
SELECT sizes.*,
    (SELECT avg(if(status = 'cancelled', 1, 0)) FROM subscriptions) AS churn_rate,
    (SELECT avg(installation_delay_days) FROM installations) AS avg_delay_days,
    if(sizes.support_tickets = 0, 0,
        (SELECT count(DISTINCT customer_id) FROM support_tickets) / nullif(sizes.customers, 0))
        AS customers_with_tickets_60d,
    if(sizes.upsells = 0, 0,
        (SELECT count(DISTINCT customer_id) FROM upsells) / nullif(sizes.customers, 0))
        AS upsell_adopters
FROM sizes
