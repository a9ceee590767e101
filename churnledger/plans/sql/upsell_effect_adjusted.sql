WITH installed AS (
    SELECT *,
        CAST(cancellation_date IS NOT NULL AS INT) AS lost,
        CAST(EXISTS (FROM upsells x WHERE x.customer_id = c.customer_id) AS INT) AS has_upsell,
        if(installation_delay_days <= 2, '0–2', if(installation_delay_days <= 5, '3–5', '6+'))
            AS delay_bucket
    FROM customers c JOIN subscriptions USING (customer_id) JOIN installations USING (customer_id)
),
usable AS (
    SELECT sum(has_upsell) AS buyers,
        avg(lost) FILTER (has_upsell = 1) - avg(lost) FILTER (has_upsell = 0) AS gap
    FROM installed
    GROUP BY year(signup_date), quarter(signup_date), age_group, acquisition_channel, delay_bucket
    HAVING count(DISTINCT has_upsell) = 2
)
SELECT count(*) AS strata, CAST(coalesce(sum(buyers), 0) AS BIGINT) AS matched_buyers,
    (SELECT avg(lost) FILTER (has_upsell = 1) - avg(lost) FILTER (has_upsell = 0) FROM installed)
        AS crude_gap,
    sum(gap * buyers) / sum(buyers) AS adjusted_gap
FROM usable
