WITH attempts AS (
    SELECT DISTINCT * FROM payments
    WHERE payment_status IN ('paid', 'failed')
      AND customer_id IS NOT NULL AND payment_date IS NOT NULL
),
marked AS (
    SELECT *, payment_status = 'paid' AS paid,
        bool_or(payment_status = 'paid')
            OVER (PARTITION BY customer_id ORDER BY payment_date DESC, payment_id DESC) AS answered
    FROM attempts
)
SELECT customer_id, CAST(coalesce(sum(amount) FILTER (paid), 0) AS DOUBLE) AS paid_total,
    max(payment_date) FILTER (paid) AS last_paid_date,
    count(*) FILTER (NOT answered) AS open_failures,
    CASE open_failures WHEN 0 THEN 'current' WHEN 1 THEN 'reminder' ELSE 'collections' END AS stage
FROM marked
GROUP BY customer_id
