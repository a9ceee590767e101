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
