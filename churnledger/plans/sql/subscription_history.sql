WITH effective AS (
    FROM subscription_changes
    QUALIFY row_number() OVER (PARTITION BY subscription_id, changed_at ORDER BY change_id DESC) = 1
),
boundaries AS (
    FROM effective
    WINDOW w AS (PARTITION BY subscription_id ORDER BY changed_at)
    QUALIFY is_delete OR lag(is_delete, 1, true) OVER w
        OR monthly_fee IS DISTINCT FROM lag(monthly_fee) OVER w
        OR status IS DISTINCT FROM lag(status) OVER w
        OR cancellation_date IS DISTINCT FROM lag(cancellation_date) OVER w
)
SELECT subscription_id, CAST(count(*) FILTER (NOT is_delete) OVER w AS INT) AS version,
    changed_at AS valid_from, lead(changed_at) OVER w AS valid_to,
    CAST(monthly_fee AS DOUBLE) AS monthly_fee, status, cancellation_date
FROM boundaries
WINDOW w AS (PARTITION BY subscription_id ORDER BY changed_at)
QUALIFY NOT is_delete
