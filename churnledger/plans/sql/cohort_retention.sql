WITH members AS (
    SELECT cancellation_date, date_trunc('month', start_date) AS cohort,
        CAST(unnest(range(date_diff('month', start_date, DATE '2025-12-31') + 1)) AS INT)
            AS month_offset
    FROM subscriptions
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, month_offset, count(*) AS cohort_size,
    count(*) FILTER (coalesce(cancellation_date > last_day(cohort + to_months(month_offset)), true))
        AS retained,
    retained / cohort_size AS retention
FROM members
GROUP BY cohort, month_offset
