SELECT 'customers' AS table_name, count(*) AS row_count,
    count(DISTINCT customer_id) AS distinct_ids, count(DISTINCT customer_id) AS customers,
    min(signup_date) AS first_date, max(signup_date) AS last_date
FROM customers
UNION ALL
SELECT 'subscriptions' AS table_name, count(*) AS row_count,
    count(DISTINCT subscription_id) AS distinct_ids, count(DISTINCT customer_id) AS customers,
    min(start_date) AS first_date, max(start_date) AS last_date
FROM subscriptions
UNION ALL
SELECT 'installations' AS table_name, count(*) AS row_count,
    count(DISTINCT installation_id) AS distinct_ids, count(DISTINCT customer_id) AS customers,
    min(scheduled_date) AS first_date, max(scheduled_date) AS last_date
FROM installations
UNION ALL
SELECT 'support_tickets' AS table_name, count(*) AS row_count,
    count(DISTINCT ticket_id) AS distinct_ids, count(DISTINCT customer_id) AS customers,
    min(created_date) AS first_date, max(created_date) AS last_date
FROM support_tickets
UNION ALL
SELECT 'upsells' AS table_name, count(*) AS row_count,
    count(DISTINCT upsell_id) AS distinct_ids, count(DISTINCT customer_id) AS customers,
    min(upsell_date) AS first_date, max(upsell_date) AS last_date
FROM upsells
UNION ALL
SELECT 'payments' AS table_name, count(*) AS row_count,
    count(DISTINCT payment_id) AS distinct_ids, count(DISTINCT customer_id) AS customers,
    min(payment_date) AS first_date, max(payment_date) AS last_date
FROM payments
