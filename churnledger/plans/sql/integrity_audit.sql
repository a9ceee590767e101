UNPIVOT (
    SELECT 'customers' AS table_name,
        count(*) - count(DISTINCT x.customer_id) AS repeated_id,
        count(*) FILTER (s.customer_id IS NULL) AS no_subscription,
        count(*) FILTER (i.customer_id IS NULL) AS no_installation
    FROM customers x
    LEFT JOIN subscriptions s ON s.customer_id = x.customer_id
    LEFT JOIN installations i ON i.customer_id = x.customer_id
    UNION ALL BY NAME
    SELECT 'subscriptions' AS table_name,
        count(*) - count(DISTINCT x.subscription_id) AS repeated_id,
        count(*) FILTER (c.customer_id IS NULL) AS orphan,
        count(*) FILTER (
            status IS DISTINCT FROM if(cancellation_date IS NULL, 'active', 'cancelled'))
            AS status_mismatch,
        count(*) FILTER (cancellation_date < start_date) AS ends_before_start
    FROM subscriptions x
    LEFT JOIN customers c ON c.customer_id = x.customer_id
    UNION ALL BY NAME
    SELECT 'installations' AS table_name,
        count(*) - count(DISTINCT x.installation_id) AS repeated_id,
        count(*) FILTER (c.customer_id IS NULL) AS orphan,
        count(*) FILTER (installation_delay_days <> completed_date - scheduled_date)
            AS delay_mismatch,
        count(*) FILTER (over_sla_flag <> (installation_delay_days > 7)) AS sla_flag_mismatch
    FROM installations x
    LEFT JOIN customers c ON c.customer_id = x.customer_id
    UNION ALL BY NAME
    SELECT 'support_tickets' AS table_name,
        count(*) - count(DISTINCT x.ticket_id) AS repeated_id,
        count(*) FILTER (c.customer_id IS NULL) AS orphan,
        count(*) FILTER (created_date < signup_date) AS before_signup,
        count(*) FILTER (created_date > cancellation_date) AS after_cancellation
    FROM support_tickets x
    LEFT JOIN customers c ON c.customer_id = x.customer_id
    LEFT JOIN subscriptions s ON s.customer_id = x.customer_id
    UNION ALL BY NAME
    SELECT 'upsells' AS table_name,
        count(*) - count(DISTINCT x.upsell_id) AS repeated_id,
        count(*) FILTER (c.customer_id IS NULL) AS orphan,
        count(*) FILTER (upsell_date < signup_date) AS before_signup,
        count(*) FILTER (upsell_date > cancellation_date) AS after_cancellation
    FROM upsells x
    LEFT JOIN customers c ON c.customer_id = x.customer_id
    LEFT JOIN subscriptions s ON s.customer_id = x.customer_id
    UNION ALL BY NAME
    SELECT 'payments' AS table_name,
        count(*) - count(DISTINCT x.payment_id) AS repeated_id,
        count(*) FILTER (c.customer_id IS NULL) AS orphan,
        count(*) FILTER (payment_date < signup_date) AS before_signup,
        count(*) FILTER (payment_date > cancellation_date) AS after_cancellation,
        count(*) FILTER ((payment_status IN ('paid', 'failed')) IS NOT TRUE) AS unknown_status
    FROM payments x
    LEFT JOIN customers c ON c.customer_id = x.customer_id
    LEFT JOIN subscriptions s ON s.customer_id = x.customer_id
) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME check_name VALUE violations
