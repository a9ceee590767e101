WITH months AS (
    SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-11-01', INTERVAL 1 MONTH))
        AS DATE) AS month
)
SELECT customer_id, snapshot_date, CAST(snapshot_date - start_date AS INT) AS tenure_days,
    (SELECT count(DISTINCT ticket_id) FROM support_tickets t
     WHERE t.customer_id = s.customer_id AND snapshot_date - created_date BETWEEN 0 AND 60)
        AS tickets_60d,
    (SELECT count(DISTINCT payment_id) FROM payments p
     WHERE p.customer_id = s.customer_id AND payment_status = 'failed'
       AND snapshot_date - payment_date BETWEEN 0 AND 60) AS failed_payments_60d,
    CAST(EXISTS (FROM upsells u
                 WHERE u.customer_id = s.customer_id AND upsell_date <= snapshot_date)
        AS INT) AS has_upsell,
    if(cancellation_date - snapshot_date BETWEEN 1 AND 30, 1, 0) AS churned_next_30d
FROM subscriptions s, (SELECT last_day(month) AS snapshot_date FROM months)
WHERE start_date <= snapshot_date AND coalesce(cancellation_date > snapshot_date, true)
