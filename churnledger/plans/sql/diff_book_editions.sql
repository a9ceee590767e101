WITH new_subscriptions AS (
    WITH winners AS (
        FROM subscription_changes
        QUALIFY row_number()
            OVER (PARTITION BY subscription_id ORDER BY changed_at DESC, change_id DESC) = 1
    ),
    merged AS (
        FROM subscriptions ANTI JOIN winners USING (subscription_id)
        UNION ALL BY NAME
        FROM winners WHERE NOT is_delete
    )
    SELECT subscription_id, customer_id, start_date, CAST(monthly_fee AS DOUBLE) AS monthly_fee,
        status, cancellation_date, change_id AS last_change_id
    FROM merged
),
new_payments AS (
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
    SELECT payment_id, customer_id, payment_date, CAST(amount AS DOUBLE) AS amount, payment_status,
        action
    FROM (
        SELECT DISTINCT *, 'kept' AS action FROM payments ANTI JOIN winners USING (payment_id)
        UNION ALL BY NAME
        FROM winners
    )
),
records AS (
    SELECT 'subscriptions' AS table_name, coalesce(o.subscription_id, n.subscription_id) AS record_id,
        coalesce(copies, 0) AS old_rows, CAST(n.subscription_id IS NOT NULL AS BIGINT) AS new_rows,
        concat_ws(',',
            if(o.customer_id IS DISTINCT FROM n.customer_id, 'customer_id', NULL),
            if(o.start_date IS DISTINCT FROM n.start_date, 'start_date', NULL),
            if(o.monthly_fee IS DISTINCT FROM n.monthly_fee, 'monthly_fee', NULL),
            if(o.status IS DISTINCT FROM n.status, 'status', NULL),
            if(o.cancellation_date IS DISTINCT FROM n.cancellation_date, 'cancellation_date', NULL)) AS changed
    FROM (
        SELECT subscription_id, count(*) AS copies,
            customer_id, start_date, CAST(monthly_fee AS DOUBLE) AS monthly_fee, status, cancellation_date
        FROM subscriptions GROUP BY ALL
    ) o
    FULL JOIN new_subscriptions n ON n.subscription_id = o.subscription_id
    UNION ALL
    SELECT 'payments' AS table_name, coalesce(o.payment_id, n.payment_id) AS record_id,
        coalesce(copies, 0) AS old_rows, CAST(n.payment_id IS NOT NULL AS BIGINT) AS new_rows,
        concat_ws(',',
            if(o.customer_id IS DISTINCT FROM n.customer_id, 'customer_id', NULL),
            if(o.payment_date IS DISTINCT FROM n.payment_date, 'payment_date', NULL),
            if(o.amount IS DISTINCT FROM n.amount, 'amount', NULL),
            if(o.payment_status IS DISTINCT FROM n.payment_status, 'payment_status', NULL)) AS changed
    FROM (
        SELECT payment_id, count(*) AS copies,
            customer_id, payment_date, CAST(amount AS DOUBLE) AS amount, payment_status
        FROM payments GROUP BY ALL
    ) o
    FULL JOIN new_payments n ON n.payment_id = o.payment_id
)
SELECT table_name, record_id,
    CASE WHEN old_rows = 0 THEN 'inserted' WHEN new_rows = 0 THEN 'deleted'
         WHEN changed <> '' THEN 'updated' ELSE 'copies' END AS change_type,
    old_rows - if(change_type = 'copies', 1, 0) AS rows_removed,
    new_rows - if(change_type = 'copies', 1, 0) AS rows_added,
    if(change_type = 'updated', changed, NULL) AS changed_columns
FROM records
WHERE rows_removed + rows_added > 0
