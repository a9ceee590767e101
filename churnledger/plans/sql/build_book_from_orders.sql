WITH quotes AS (
    SELECT s.*,
        CASE WHEN s.base_fee + r.amount + c.amount IS NOT NULL
             THEN least(greatest(s.base_fee + r.amount + c.amount, 19.90), 69.90) END AS fee
    FROM (SELECT DISTINCT * FROM signups) s
    LEFT JOIN price_rules r ON r.kind = 'region' AND r.label = s.region
    LEFT JOIN price_rules c ON c.kind = 'channel' AND c.label = s.acquisition_channel
),
first_requests AS (
    SELECT customer_id, request_id, window_frac
    FROM cancellation_requests
    WHERE window_frac BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY request_id) = 1
),
ordered AS (
    SELECT customer_id, sum(amount) AS fees
    FROM (SELECT DISTINCT * FROM addon_orders)
    JOIN price_rules ON kind = 'addon' AND label = upsell_type
    GROUP BY customer_id
),
spans AS (
    SELECT *,
        CASE WHEN raw_delay_days IS NOT NULL
             THEN CAST(round_even(least(greatest(raw_delay_days, 0), 30), 0) AS INT) END AS delay,
        CASE WHEN signup_date IS NOT NULL AND contract_length_months IS NOT NULL
             THEN least(30 * CAST(contract_length_months AS BIGINT),
                        DATE '2025-12-31' - signup_date) END AS max_days
    FROM quotes LEFT JOIN first_requests USING (customer_id) LEFT JOIN ordered USING (customer_id)
),
ended AS (
    SELECT *,
        if(max_days > 30,
           signup_date + CAST(floor(30 + window_frac * (max_days - 30)) AS INT), NULL)
            AS cancellation_date
    FROM spans
),
counted AS (
    SELECT *, coalesce(len(generate_series(
        signup_date, coalesce(cancellation_date, DATE '2025-12-31'), INTERVAL 30 DAY
    )), 0) AS charges
    FROM ended
)
SELECT customer_id, CAST(fee AS DOUBLE) AS monthly_fee,
    CAST(coalesce(fees, 0) AS DOUBLE) AS upsell_fee,
    signup_date + lead_days + delay AS completed_date, cancellation_date, charges,
    CAST(charges * (fee + coalesce(fees, 0)) AS DOUBLE) AS billed
FROM counted
