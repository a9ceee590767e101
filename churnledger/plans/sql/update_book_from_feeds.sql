WITH quotes AS (
    SELECT s.*,
        CASE WHEN s.base_fee + r.amount + c.amount IS NOT NULL
             THEN least(greatest(s.base_fee + r.amount + c.amount, 19.90), 69.90) END AS fee
    FROM (SELECT DISTINCT * FROM signups) s
    LEFT JOIN price_rules r ON r.kind = 'region' AND r.label = s.region
    LEFT JOIN price_rules c ON c.kind = 'channel' AND c.label = s.acquisition_channel
),
judged AS (
    SELECT *,
        CASE WHEN customer_id IN (SELECT customer_id FROM customers)
               OR customer_id IN (SELECT customer_id FROM subscriptions)
               OR customer_id IN (SELECT subscription_id FROM subscriptions) THEN 'exists'
             WHEN signup_date IS NULL THEN 'undated'
             WHEN fee IS NULL THEN 'unpriced'
             ELSE 'opened' END AS outcome
    FROM quotes
),
opened AS (FROM judged WHERE outcome = 'opened'),
all_customers AS (FROM customers UNION ALL BY NAME FROM opened),
all_subscriptions AS (
    FROM subscriptions
    UNION ALL SELECT customer_id, customer_id, signup_date, fee, 'active', NULL FROM opened
),
all_installations AS (
    SELECT customer_id, completed_date FROM installations
    UNION ALL
    SELECT customer_id, signup_date + lead_days + CASE WHEN raw_delay_days IS NOT NULL
        THEN CAST(round_even(least(greatest(raw_delay_days, 0), 30), 0) AS INT) END
    FROM opened
    WHERE customer_id NOT IN (SELECT unnest([installation_id, customer_id]) FROM installations)
),
addons AS (
    SELECT customer_id, upsell_monthly_fee AS fee FROM (SELECT DISTINCT * FROM upsells)
    UNION ALL
    SELECT customer_id, amount
    FROM (SELECT DISTINCT customer_id, upsell_type FROM addon_orders WHERE order_date IS NOT NULL)
    ANTI JOIN upsells USING (customer_id, upsell_type)
    JOIN price_rules ON kind = 'addon' AND label = upsell_type
),
ended AS (
    WITH first_requests AS (
        SELECT customer_id, request_id, window_frac
        FROM cancellation_requests
        WHERE window_frac BETWEEN 0 AND 1
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY request_id) = 1
    ),
    spans AS (
        SELECT *,
            CASE WHEN start_date IS NOT NULL AND contract_length_months IS NOT NULL
                 THEN least(30 * CAST(contract_length_months AS BIGINT),
                            DATE '2025-12-31' - start_date) END AS max_days
        FROM all_subscriptions LEFT JOIN all_customers USING (customer_id)
    )
    SELECT subscription_id, s.customer_id, start_date, monthly_fee,
        if(request_id IS NULL, status, 'cancelled') AS status,
        coalesce(cancellation_date, start_date + CAST(floor(30 + window_frac * (max_days - 30)) AS INT))
            AS cancellation_date,
        request_id
    FROM spans s
    LEFT JOIN first_requests r
        ON r.customer_id = s.customer_id AND s.cancellation_date IS NULL AND s.max_days > 30
),
amended AS (
    WITH winners AS (
        FROM subscription_changes
        QUALIFY row_number()
            OVER (PARTITION BY subscription_id ORDER BY changed_at DESC, change_id DESC) = 1
    ),
    merged AS (
        FROM ended ANTI JOIN winners USING (subscription_id)
        UNION ALL BY NAME
        FROM winners WHERE NOT is_delete
    )
    SELECT subscription_id, customer_id, start_date, monthly_fee,
        status, cancellation_date, change_id AS last_change_id
    FROM merged
),
corrected AS (
    WITH lines AS (
        SELECT line_id,
            CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN [
                nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
                FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
            ] END AS fields
        FROM csv_lines
        WHERE table_name = 'payments' AND line_no > 1 AND file_name IN (
            SELECT file_name FROM csv_lines
            WHERE line_no = 1 AND regexp_replace(line_text, '^' || chr(65279), '')
                = 'payment_id,customer_id,payment_date,amount,payment_status')
    ),
    typed AS (
        SELECT *, TRY_CAST(fields[1] AS BIGINT) AS payment_id,
            TRY_CAST(fields[2] AS BIGINT) AS customer_id, TRY_CAST(fields[3] AS DATE) AS payment_date,
            TRY_CAST(fields[4] AS DECIMAL(12, 2)) AS amount, fields[5] AS payment_status
        FROM lines
        WHERE len(fields) = 5
    ),
    winners AS (
        SELECT *, if(payment_id IN (SELECT payment_id FROM payments), 'updated', 'inserted') AS action
        FROM typed
        WHERE fields[1] SIMILAR TO '-?[0-9]+' AND payment_id IS NOT NULL
          AND (fields[2] IS NULL OR fields[2] SIMILAR TO '-?[0-9]+' AND customer_id IS NOT NULL)
          AND (fields[3] IS NULL OR fields[3] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
               AND payment_date >= DATE '0001-01-01')
          AND (fields[4] IS NULL OR fields[4] SIMILAR TO '-?[0-9]{1,10}([.][0-9]{1,2})?')
        QUALIFY line_id = max(line_id) OVER (PARTITION BY payment_id)
    )
    SELECT payment_id, customer_id, payment_date, amount, payment_status,
        action
    FROM (
        SELECT DISTINCT *, 'kept' AS action FROM payments ANTI JOIN winners USING (payment_id)
        UNION ALL BY NAME
        FROM winners
    )
)
SELECT customer_id, outcome IS NOT NULL AS is_new,
    (SELECT CAST(sum(monthly_fee) AS DOUBLE) FROM amended a WHERE a.customer_id = c.customer_id)
        AS monthly_fee,
    (SELECT min(cancellation_date) FROM amended a WHERE a.customer_id = c.customer_id)
        AS cancellation_date,
    completed_date,
    (SELECT count(DISTINCT ticket_id) FROM support_tickets t WHERE t.customer_id = c.customer_id)
        AS tickets,
    (SELECT count(*) FROM corrected p WHERE p.customer_id = c.customer_id) AS payments,
    (SELECT CAST(coalesce(sum(a.fee), 0) AS DOUBLE) FROM addons a
     WHERE a.customer_id = c.customer_id) AS upsell_fee,
    (SELECT CAST(coalesce(sum(amount), 0) AS DOUBLE) FROM corrected p
     WHERE p.customer_id = c.customer_id AND payment_status = 'paid') AS revenue_paid
FROM all_customers c LEFT JOIN all_installations USING (customer_id)
