WITH installed AS (
    SELECT *,
        CAST(EXISTS (FROM support_tickets x WHERE x.customer_id = c.customer_id) AS INT)
            AS has_ticket,
        CAST(EXISTS (FROM upsells x WHERE x.customer_id = c.customer_id) AS INT) AS has_upsell,
        if(installation_delay_days <= 2, '0–2', if(installation_delay_days <= 5, '3–5', '6+'))
            AS delay_bucket
    FROM customers c JOIN subscriptions USING (customer_id) JOIN installations USING (customer_id)
),
drivers AS (
    SELECT ['region', 'age_group', 'acquisition_channel', 'contract_length_months',
            'delay_bucket', 'has_ticket', 'has_upsell'] AS names
),
observations AS (
    SELECT cancellation_date, unnest(names) AS driver,
        unnest([region, age_group, acquisition_channel, CAST(contract_length_months AS VARCHAR),
                delay_bucket, CAST(has_ticket AS VARCHAR), CAST(has_upsell AS VARCHAR)]) AS level
    FROM installed, drivers
),
cells AS (
    SELECT driver, count(*) AS n, count(cancellation_date) AS lost,
        n * (SELECT count(cancellation_date) / count(*) FROM installed) AS expected
    FROM observations
    GROUP BY driver, level
)
SELECT driver, count(n) AS levels,
    round(sum((lost - expected) ** 2 / nullif(expected, 0)
        + (lost - expected) ** 2 / nullif(n - expected, 0)), 14) AS chi_square,
    sqrt(chi_square / sum(n)) AS cramers_v
FROM (SELECT unnest(names) AS driver FROM drivers) LEFT JOIN cells USING (driver)
GROUP BY driver
