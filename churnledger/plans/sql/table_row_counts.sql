UNPIVOT (SELECT
    (SELECT count(*) FROM customers) AS customers,
    (SELECT count(*) FROM subscriptions) AS subscriptions,
    (SELECT count(*) FROM installations) AS installations,
    (SELECT count(*) FROM support_tickets) AS support_tickets,
    (SELECT count(*) FROM upsells) AS upsells,
    (SELECT count(*) FROM payments) AS payments
) ON COLUMNS(*) INTO NAME table_name VALUE "rows"
