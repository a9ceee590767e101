WITH firsts AS (
    FROM addon_offers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY offer_id) = 1
),
covered AS (
    SELECT *, CAST(coalesce(cancellation_date <= offer_date + 180, false) AS INT) AS churned
    FROM firsts JOIN subscriptions USING (customer_id)
    WHERE is_treated IS NOT NULL AND offer_date BETWEEN start_date AND DATE '2025-07-04'
      AND coalesce(offer_date < cancellation_date, true)
),
arms AS (
    SELECT grouping(upsell_type) = 1 AS is_total, upsell_type,
        count(*) FILTER (is_treated) AS treated,
        count(*) FILTER (NOT is_treated) AS controls,
        count(*) FILTER (is_treated AND accepted_flag) AS accepted,
        avg(churned) FILTER (is_treated) AS treated_churn,
        avg(churned) FILTER (NOT is_treated) AS control_churn
    FROM covered
    GROUP BY GROUPING SETS ((upsell_type), ())
),
estimates AS (
    SELECT *, control_churn - treated_churn AS uplift,
        1.96 * sqrt(treated_churn * (1 - treated_churn) / treated
                    + control_churn * (1 - control_churn) / controls) AS margin
    FROM arms
)
SELECT * EXCLUDE (margin), uplift - margin AS ci_low, uplift + margin AS ci_high FROM estimates
