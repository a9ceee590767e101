WITH unbounded AS (
    SELECT *,
        0.22 + installation_delay_days / 80 + 0.18 * CAST(NOT first_time_success_flag AS INT) AS p
    FROM installations
)
SELECT installation_id, customer_id,
    CASE WHEN p IS NOT NULL THEN round(least(greatest(p, 0.05), 0.75), 6) END AS ticket_prob,
    round(1 + installation_delay_days / 12, 6) AS ticket_intensity
FROM unbounded
