SELECT installation_id, customer_id,
    CASE WHEN installation_delay_days IS NOT NULL
         THEN round(least(greatest(0.95 - installation_delay_days / 60, 0.75), 0.97), 6)
    END AS success_prob
FROM installations
