WITH grid AS (
    SELECT customer_id, label,
        EXISTS (FROM upsells u WHERE u.customer_id = c.customer_id AND upsell_type = label) AS owns
    FROM customers c JOIN price_rules ON kind = 'addon'
),
popularity AS (SELECT label, avg(CAST(owns AS INT)) AS popular FROM grid GROUP BY label),
shares AS (
    SELECT a.label AS owned, b.label, avg(CAST(b.owns AS INT)) AS share
    FROM grid a JOIN grid b USING (customer_id)
    WHERE a.owns
    GROUP BY ALL
),
offers AS (
    SELECT b.customer_id, b.label AS upsell_type, coalesce(max(share), max(popular)) AS score,
        if(count(share) > 0, 'owned', 'popular') AS basis
    FROM grid b
    JOIN subscriptions s ON s.customer_id = b.customer_id AND cancellation_date IS NULL
    JOIN popularity ON popularity.label = b.label
    LEFT JOIN grid a ON a.customer_id = b.customer_id AND a.owns
    LEFT JOIN shares ON shares.owned = a.label AND shares.label = b.label
    WHERE NOT b.owns
    GROUP BY b.customer_id, b.label
)
FROM offers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, upsell_type) = 1
