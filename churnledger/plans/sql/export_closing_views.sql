WITH ended AS (FROM subscriptions WHERE cancellation_date IS NOT NULL),
months AS (SELECT DISTINCT date_trunc('month', payment_date) AS month FROM payments)
SELECT 'v_customer_base' AS view_name, count(*) AS row_count, 17 AS column_count,
    count(cancellation_date) AS churned
FROM customers LEFT JOIN ended USING (customer_id)
UNION ALL
SELECT 'v_churn_drivers', count(*), 11, count(cancellation_date)
FROM customers LEFT JOIN ended USING (customer_id)
UNION ALL
SELECT 'v_payments_enriched', count(*), 14, count(cancellation_date)
FROM payments LEFT JOIN ended USING (customer_id)
UNION ALL
SELECT 'v_monthly_kpis', (SELECT count(*) FROM months), 5, count(*)
FROM ended JOIN months ON month = date_trunc('month', cancellation_date)
