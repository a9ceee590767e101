WITH drawn AS (
    SELECT customer_id,
        CAST('0x' || left(md5('42:arm:' || customer_id), 8) AS BIGINT) / 2 ** 32 AS u
    FROM customers
)
SELECT customer_id,
    CASE WHEN u < 0.38 THEN 'Web' WHEN u < 0.60 THEN 'Phone' WHEN u < 0.74 THEN 'Partner'
         WHEN u < 0.90 THEN 'In-store' ELSE 'Referral' END AS arm
FROM drawn
