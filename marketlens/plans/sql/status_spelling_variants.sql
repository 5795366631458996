-- Stored spellings of each order status with their share of the normalised status.
WITH d AS (
    SELECT order_status, COUNT(*) AS status_count FROM shop_orders GROUP BY order_status
), n AS (
    SELECT CASE WHEN lower(trim(order_status)) = 'cancelled' THEN 'canceled'
                ELSE lower(trim(order_status)) END AS normalised_status,
           order_status, status_count
    FROM d
)
SELECT normalised_status, order_status, status_count,
       CAST(status_count AS DOUBLE) / CAST(SUM(status_count) OVER (PARTITION BY normalised_status) AS DOUBLE) * 100
           AS share_of_status,
       COALESCE(order_status = normalised_status, false) AS is_canonical
FROM n
