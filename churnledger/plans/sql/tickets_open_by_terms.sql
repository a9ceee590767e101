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
),
periods AS (
    SELECT subscription_id, CAST(count(*) FILTER (NOT is_delete) OVER w AS INT) AS version,
        customer_id, changed_at AS valid_from, lead(changed_at) OVER w AS valid_to
    FROM boundaries
    WINDOW w AS (PARTITION BY subscription_id ORDER BY changed_at)
    QUALIFY NOT is_delete
),
spans AS (
    SELECT DISTINCT ticket_id, customer_id, CAST(created_date AS TIMESTAMP) AS opens,
        least(TIMESTAMP '2026-01-01', CASE WHEN resolved_flag THEN opens + to_seconds(
            round(3600 * CAST(least(greatest(resolution_time_hours, 0), 1e8) AS DECIMAL(20, 10)))
        ) END) AS closes
    FROM support_tickets
    WHERE created_date IS NOT NULL
)
SELECT p.*, count(ticket_id) AS open_tickets, count(*) FILTER (opens < valid_from) AS carried_in,
    coalesce(sum(epoch_us(least(closes, valid_to)) - epoch_us(greatest(opens, valid_from)))
        FILTER (ticket_id IS NOT NULL), 0) / 3.6e9 AS open_hours
FROM periods p
LEFT JOIN spans s
    ON s.customer_id = p.customer_id AND greatest(opens, valid_from) < least(closes, valid_to)
GROUP BY ALL
