-- Empty text reads back as null, because null is written as an empty field.
WITH layout AS (
    SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS row_count, *
    FROM (DESCRIBE customers)
    UNION ALL
    SELECT 'subscriptions' AS table_name, (SELECT count(*) FROM subscriptions) AS row_count, *
    FROM (DESCRIBE subscriptions)
    UNION ALL
    SELECT 'installations' AS table_name, (SELECT count(*) FROM installations) AS row_count, *
    FROM (DESCRIBE installations)
    UNION ALL
    SELECT 'support_tickets' AS table_name, (SELECT count(*) FROM support_tickets) AS row_count, *
    FROM (DESCRIBE support_tickets)
    UNION ALL
    SELECT 'upsells' AS table_name, (SELECT count(*) FROM upsells) AS row_count, *
    FROM (DESCRIBE upsells)
    UNION ALL
    SELECT 'payments' AS table_name, (SELECT count(*) FROM payments) AS row_count, *
    FROM (DESCRIBE payments)
),
cells AS (
    SELECT 'customers' AS table_name, *
    FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM customers) ON COLUMNS(*))
    UNION ALL
    SELECT 'subscriptions' AS table_name, *
    FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM subscriptions) ON COLUMNS(*))
    UNION ALL
    SELECT 'installations' AS table_name, *
    FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM installations) ON COLUMNS(*))
    UNION ALL
    SELECT 'support_tickets' AS table_name, *
    FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM support_tickets) ON COLUMNS(*))
    UNION ALL
    SELECT 'upsells' AS table_name, *
    FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM upsells) ON COLUMNS(*))
    UNION ALL
    SELECT 'payments' AS table_name, *
    FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM payments) ON COLUMNS(*))
)
SELECT l.table_name, column_name, row_count, row_count - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    CAST(if(column_type = 'VARCHAR', coalesce(sum(length(value)), 0), NULL) AS BIGINT)
        AS total_chars
FROM layout l
LEFT JOIN cells c ON c.table_name = l.table_name AND c.name = column_name AND value <> ''
GROUP BY l.table_name, column_name, column_type, row_count
