SELECT time_bucket(INTERVAL 6 HOURS, booked_at) - to_hours(6 * back) AS window_start,
    count(*) AS attempts, count(*) FILTER (payment_status = 'failed') AS failures,
    failures / attempts AS failure_rate,
    attempts >= 20 AND 100 * failures > 9 * attempts AS is_alert
FROM (SELECT DISTINCT * FROM payments), range(4) AS steps(back)
WHERE payment_status IN ('paid', 'failed')
GROUP BY window_start
