WITH layouts(table_name, header, kinds) AS (VALUES
    ('customers',
     'customer_id,signup_date,region,age_group,acquisition_channel,contract_length_months',
     ['id', 'date', 'text', 'text', 'text', 'int']),
    ('subscriptions',
     'subscription_id,customer_id,start_date,monthly_fee,status,cancellation_date',
     ['id', 'id', 'date', 'money', 'text', 'date']),
    ('installations',
     'installation_id,customer_id,scheduled_date,completed_date,installation_delay_days,'
         || 'over_sla_flag,first_time_success_flag',
     ['id', 'id', 'date', 'date', 'int', 'flag', 'flag']),
    ('support_tickets',
     'ticket_id,customer_id,created_date,issue_type,resolved_flag,resolution_time_hours',
     ['id', 'id', 'date', 'text', 'flag', 'double']),
    ('upsells',
     'upsell_id,customer_id,upsell_type,upsell_date,upsell_monthly_fee',
     ['id', 'id', 'text', 'date', 'money']),
    ('payments',
     'payment_id,customer_id,payment_date,amount,payment_status',
     ['id', 'id', 'date', 'money', 'text'])
),
lines AS (
    SELECT *,
        EXISTS (FROM csv_lines h WHERE h.file_name = l.file_name AND h.line_no = 1
                AND h.line_text IN (header, chr(65279) || header)) AS has_header,
        CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN [
            nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
        ] END AS fields
    FROM csv_lines l LEFT JOIN layouts USING (table_name)
    WHERE line_no > 1
),
misfits AS (
    SELECT line_id
    FROM (SELECT line_id, unnest(fields) AS f, unnest(kinds) AS kind FROM lines)
    WHERE f IS NOT NULL AND NOT CASE kind
        WHEN 'id' THEN f SIMILAR TO '-?[0-9]+' AND TRY_CAST(f AS BIGINT) IS NOT NULL
        WHEN 'int' THEN f SIMILAR TO '-?[0-9]+' AND TRY_CAST(f AS INT) IS NOT NULL
        WHEN 'money' THEN f SIMILAR TO '-?0*[0-9]{1,10}([.][0-9]{1,2})?'
        WHEN 'double' THEN f SIMILAR TO '-?[0-9]+([.][0-9]+)?'
            AND isfinite(TRY_CAST(f AS DOUBLE)) IS TRUE
        WHEN 'date' THEN f SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
            AND (TRY_CAST(f AS DATE) >= DATE '0001-01-01') IS TRUE
        WHEN 'flag' THEN lower(f) IN ('true', 'false')
        ELSE true END
)
SELECT line_id, table_name, outcome,
    if(outcome = 'loaded', TRY_CAST(fields[1] AS BIGINT), NULL) AS record_id
FROM (
    SELECT *,
        CASE WHEN NOT has_header THEN 'bad_header'
             WHEN line_text = '' THEN 'blank'
             WHEN len(fields) IS DISTINCT FROM len(kinds) THEN 'bad_shape'
             WHEN line_id IN (FROM misfits) THEN 'bad_value'
             WHEN fields[1] IS NULL THEN 'no_id'
             ELSE 'loaded' END AS outcome
    FROM lines
)
