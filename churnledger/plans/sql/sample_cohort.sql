WITH chances AS (
    SELECT 'addon_offer' AS cohort, customer_id, CAST(0.18 AS DOUBLE) AS prob FROM customers
    UNION ALL
    SELECT 'care_call', customer_id, least(greatest(
        0.22 + installation_delay_days / 80 + 0.18 * CAST(NOT first_time_success_flag AS INT),
        0.05), 0.75)
    FROM customers JOIN installations USING (customer_id)
    WHERE installation_delay_days IS NOT NULL AND first_time_success_flag IS NOT NULL
)
SELECT * FROM chances
WHERE CAST('0x' || left(md5('42:' || cohort || ':' || customer_id), 8) AS BIGINT) / 2 ** 32 < prob
