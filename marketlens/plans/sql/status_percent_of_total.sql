-- Share of each status in all order rows.
WITH d AS (SELECT order_status, COUNT(*) AS status_count FROM shop_orders GROUP BY order_status)
SELECT order_status, status_count,
       CAST(status_count AS DOUBLE) / (SELECT SUM(status_count) FROM d) * 100 AS percent
FROM d
