-- Percentages are rounded in whole numbers, so that exact halves go up.
WITH marked AS (
    SELECT *, CAST(EXISTS (FROM support_tickets x WHERE x.customer_id = c.customer_id) AS INT)
        AS has_ticket
    FROM customers c JOIN subscriptions USING (customer_id)
)
SELECT has_ticket, count(*) AS customers,
    CAST((20000 * count(cancellation_date) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
        AS churn_rate_pct
FROM marked
GROUP BY ALL
