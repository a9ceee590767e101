WITH spells AS (
    SELECT
        if(installation_delay_days <= 2, '0–2', if(installation_delay_days <= 5, '3–5', '6+'))
            AS delay_bucket,
        coalesce(cancellation_date <= DATE '2025-12-31', false) AS ended,
        CAST(if(ended, cancellation_date, DATE '2025-12-31') - start_date AS INT) AS days
    FROM subscriptions JOIN installations USING (customer_id)
    WHERE start_date <= DATE '2025-12-31' AND coalesce(cancellation_date >= start_date, true)
),
risk_sets AS (
    SELECT delay_bucket, e.days AS tenure_days, count(*) AS at_risk,
        count(*) FILTER (s.ended AND s.days = e.days) AS cancelled
    FROM (SELECT DISTINCT delay_bucket, days FROM spells WHERE ended) e
    JOIN spells s USING (delay_bucket)
    WHERE s.days >= e.days
    GROUP BY ALL
)
SELECT *, product(1 - cancelled / at_risk) OVER (PARTITION BY delay_bucket ORDER BY tenure_days)
    AS survival
FROM risk_sets
