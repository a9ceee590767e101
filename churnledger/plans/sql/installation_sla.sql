WITH jobs AS (
    SELECT DISTINCT customer_id, signup_date + lead_days AS scheduled_date,
        CASE WHEN raw_delay_days IS NOT NULL
             THEN CAST(round_even(least(greatest(raw_delay_days, 0), 30), 0) AS INT) END AS delay
    FROM signups
)
SELECT customer_id, scheduled_date, scheduled_date + delay AS completed_date,
    delay AS installation_delay_days, delay > 7 AS over_sla_flag
FROM jobs
