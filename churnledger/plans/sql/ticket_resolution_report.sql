WITH dated AS (SELECT DISTINCT * FROM support_tickets WHERE created_date IS NOT NULL),
marked AS (
    SELECT *, if(resolved_flag, resolution_time_hours, NULL) AS hours,
        EXISTS (FROM dated e
                WHERE e.customer_id = t.customer_id AND e.issue_type = t.issue_type
                  AND e.created_date >= t.created_date - 14
                  AND (e.created_date, e.ticket_id) < (t.created_date, t.ticket_id)) AS is_repeat
    FROM dated t
)
SELECT strftime(created_date, '%Y-%m') AS year_month, issue_type, count(*) AS tickets,
    count(*) FILTER (resolved_flag) AS resolved,
    list(hours ORDER BY hours NULLS LAST)[(count(hours) + 1) // 2] AS median_hours,
    list(hours ORDER BY hours NULLS LAST)[(9 * count(hours) + 9) // 10] AS p90_hours,
    count(*) FILTER (is_repeat) AS repeat_tickets
FROM marked
GROUP BY year_month, issue_type
