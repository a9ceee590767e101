WITH written AS (
    SELECT 'region' AS kind, region AS label, customer_id AS id FROM signups
    UNION SELECT 'channel', acquisition_channel, customer_id FROM signups
    UNION SELECT 'addon', upsell_type, order_id FROM addon_orders
)
SELECT w.kind, w.label, count(DISTINCT id) AS records, min(r.label) AS suggestion
FROM (FROM written ANTI JOIN price_rules USING (kind, label)) w
LEFT JOIN price_rules r
    ON r.kind = w.kind AND lower(strip_accents(r.label)) = lower(strip_accents(trim(w.label)))
WHERE w.label IS NOT NULL
GROUP BY ALL
