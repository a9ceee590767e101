WITH quotes AS (
    SELECT s.*,
        CASE WHEN s.base_fee + r.amount + c.amount IS NOT NULL
             THEN least(greatest(s.base_fee + r.amount + c.amount, 19.90), 69.90) END AS fee,
        CASE WHEN raw_delay_days IS NOT NULL
             THEN CAST(round_even(least(greatest(raw_delay_days, 0), 30), 0) AS INT) END AS delay,
        CASE WHEN signup_date IS NOT NULL AND contract_length_months IS NOT NULL
             THEN least(30 * CAST(contract_length_months AS BIGINT),
                        DATE '2025-12-31' - signup_date) END AS max_days
    FROM (SELECT DISTINCT * FROM signups) s
    LEFT JOIN price_rules r ON r.kind = 'region' AND r.label = s.region
    LEFT JOIN price_rules c ON c.kind = 'channel' AND c.label = s.acquisition_channel
),
requests AS (
    SELECT customer_id, arg_min(window_frac, request_id) AS window_frac
    FROM cancellation_requests
    WHERE window_frac BETWEEN 0 AND 1
    GROUP BY customer_id
),
ordered AS (
    SELECT customer_id, count(*) AS addons, sum(amount) AS fees
    FROM (SELECT DISTINCT * FROM addon_orders)
    JOIN price_rules ON kind = 'addon' AND label = upsell_type
    GROUP BY customer_id
),
book AS (
    SELECT *, CAST(addons IS NOT NULL AS INT) AS has_upsell,
        if(delay <= 2, '0–2', if(delay <= 5, '3–5', '6+')) AS bucket,
        if(max_days > 30,
           signup_date + CAST(floor(30 + window_frac * (max_days - 30)) AS INT), NULL) AS ends
    FROM quotes LEFT JOIN requests USING (customer_id) LEFT JOIN ordered USING (customer_id)
),
charges AS (
    SELECT customer_id, fee + coalesce(fees, 0) AS amount,
        unnest(generate_series(signup_date, coalesce(ends, DATE '2025-12-31'), INTERVAL 30 DAY))
            AS day
    FROM book
),
segments AS (
    SELECT report_name, row_key, count(*) AS customers, count(ends) AS ended
    FROM (
        SELECT ends,
            unnest(['churn_by_install_delay', 'churn_by_ticket', 'churn_by_upsell',
                    'churn_driver_matrix']) AS report_name,
            unnest([bucket || ' days', '0', CAST(has_upsell AS TEXT),
                    concat_ws('|', 0, has_upsell, bucket)]) AS row_key
        FROM book
    )
    GROUP BY ALL
),
-- Ratios are rounded in whole numbers, so that exact halves go up.
ratios(report_name, row_key, measure, part, whole) AS (
    SELECT report_name, row_key, 'churn_rate_pct', 100 * ended, customers FROM segments
    UNION ALL SELECT 'kpi_snapshot', 'all', 'churn_pct', 100 * count(ends), count(*) FROM book
    UNION ALL SELECT 'kpi_snapshot', 'all', 'avg_delay', sum(delay), count(delay) FROM book
    UNION ALL SELECT 'kpi_snapshot', 'all', 'ticket_rate_pct', 0, count(*) FROM book
    UNION ALL
    SELECT 'kpi_snapshot', 'all', 'upsell_rate_pct', 100 * count(addons), count(*) FROM book
),
months AS (
    SELECT strftime(day, '%Y-%m') AS month, sum(amount) AS revenue,
        count(DISTINCT customer_id) AS payers
    FROM charges
    GROUP BY ALL
)
SELECT report_name, row_key, measure,
    CAST((200 * part + whole) // nullif(2 * whole, 0) AS DOUBLE) / 100 AS value
FROM ratios
UNION ALL SELECT report_name, row_key, 'customers', customers FROM segments
UNION ALL SELECT 'kpi_snapshot', 'all', 'total', count(*) FROM book
UNION ALL SELECT 'kpi_snapshot', 'all', 'total_revenue', sum(amount) FROM charges
UNION ALL
SELECT 'table_row_counts', unnest(['customers', 'subscriptions', 'installations']), 'rows', count(*)
FROM book
UNION ALL SELECT 'table_row_counts', 'support_tickets', 'rows', 0
UNION ALL SELECT 'table_row_counts', 'upsells', 'rows', coalesce(sum(addons), 0) FROM book
UNION ALL SELECT 'table_row_counts', 'payments', 'rows', count(*) FROM charges
UNION ALL SELECT 'monthly_revenue', month, 'monthly_revenue', revenue FROM months
UNION ALL SELECT 'monthly_revenue', month, 'paying_customers', payers FROM months
UNION ALL (
    SELECT 'top_lifetime_value', CAST(customer_id AS TEXT), 'lifetime_value', sum(amount)
    FROM charges
    GROUP BY customer_id
    ORDER BY sum(amount) DESC NULLS LAST, customer_id
    LIMIT 20
)
