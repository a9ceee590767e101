WITH addon_fees AS (
    SELECT customer_id, sum(upsell_monthly_fee) AS fees
    FROM (SELECT DISTINCT * FROM upsells)
    GROUP BY customer_id
),
agreed AS (
    SELECT DISTINCT change_id, customer_id, monthly_fee + coalesce(fees, 0) AS expected,
        CAST(changed_at AS DATE) AS day
    FROM subscription_changes LEFT JOIN addon_fees USING (customer_id)
    WHERE NOT is_delete AND monthly_fee IS NOT NULL AND cancellation_date IS NULL
)
SELECT change_id, a.customer_id, CAST(expected AS DOUBLE) AS expected_amount,
    min(p.payment_id) AS payment_id,
    CASE WHEN count(p.payment_id) > 0 THEN 'billed'
         WHEN (SELECT max(booked_at) FROM payments) >= day + 91 THEN 'unbilled'
         ELSE 'pending' END AS outcome
FROM agreed a
LEFT JOIN payments p ON p.customer_id = a.customer_id AND amount = expected
    AND payment_status IN ('paid', 'failed') AND payment_date - day BETWEEN 1 AND 30
    AND CAST(booked_at AS DATE) - day BETWEEN 1 AND 90
GROUP BY change_id, a.customer_id, expected, day
