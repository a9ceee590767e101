SELECT strftime(completed_date, '%Y-%m') AS year_month, region, count(*) AS installations,
    avg(installation_delay_days) AS avg_delay,
    list_sort(list(installation_delay_days))[(9 * count(*) + 9) // 10] AS p90_delay,
    avg(CAST(installation_delay_days > 7 AS INT)) AS breach_rate,
    avg(CAST(first_time_success_flag AS INT)) AS first_time_rate
FROM installations LEFT JOIN customers USING (customer_id)
WHERE completed_date IS NOT NULL AND installation_delay_days IS NOT NULL
GROUP BY year_month, region
