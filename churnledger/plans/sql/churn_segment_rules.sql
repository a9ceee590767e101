WITH covered AS (
    SELECT *, CAST(installation_delay_days > 7 AS INT) AS over_sla,
        CAST(EXISTS (FROM support_tickets x WHERE x.customer_id = c.customer_id) AS INT)
            AS has_ticket,
        CAST(EXISTS (FROM upsells x WHERE x.customer_id = c.customer_id) AS INT) AS has_upsell
    FROM customers c
    JOIN subscriptions USING (customer_id)
    LEFT JOIN installations USING (customer_id)
),
everyone AS (SELECT count(*) AS n, count(cancellation_date) AS lost FROM covered),
segments AS (
    SELECT region, age_group, acquisition_channel, contract_length_months, over_sla, has_ticket,
        has_upsell, count(*) AS customers, count(cancellation_date) AS churned,
        bit_count(grouping(region, age_group, acquisition_channel, contract_length_months,
                           over_sla, has_ticket, has_upsell)) AS free
    FROM covered
    GROUP BY CUBE (region, age_group, acquisition_channel, contract_length_months, over_sla,
                   has_ticket, has_upsell)
)
SELECT segments.* EXCLUDE (free), (churned / customers) / (lost / n) AS lift
FROM segments, everyone
WHERE free < 7
  AND free + list_count([region, age_group, acquisition_channel])
      + list_count([contract_length_months, over_sla, has_ticket, has_upsell]) = 7
  AND customers >= 20 AND 100 * customers >= n
  AND lost > 0 AND 2 * churned * n >= 3 * lost * customers
