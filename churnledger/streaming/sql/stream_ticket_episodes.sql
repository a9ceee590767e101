WITH gaps AS (
    SELECT *, created_date - lag(created_date)
        OVER (PARTITION BY customer_id ORDER BY created_date, ticket_id) AS gap
    FROM (SELECT DISTINCT * FROM support_tickets)
    WHERE customer_id IS NOT NULL AND created_date IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 7)
        OVER (PARTITION BY customer_id ORDER BY created_date, ticket_id) AS episode
    FROM gaps
)
SELECT customer_id, min(created_date) AS first_date, max(created_date) AS last_date,
    count(*) AS tickets, count(*) FILTER (NOT resolved_flag) AS unresolved
FROM numbered
GROUP BY customer_id, episode
