WITH due AS (
    SELECT customer_id, CAST(day AS DATE) AS due_date, day + INTERVAL 8 DAY AS deadline
    FROM subscriptions,
        unnest(generate_series(
            start_date, least(cancellation_date, DATE '2025-12-31'), INTERVAL 30 DAY
        )) AS cycle(day)
)
SELECT d.*, min(booked_at) AS answered_at
FROM due d
LEFT JOIN payments p ON p.customer_id = d.customer_id AND payment_status IN ('paid', 'failed')
    AND payment_date - due_date BETWEEN 0 AND 7
WHERE deadline <= (SELECT max(booked_at) FROM payments)
GROUP BY ALL
HAVING answered_at IS NULL OR answered_at >= deadline
