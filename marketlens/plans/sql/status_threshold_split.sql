-- Share of each status and whether it reaches 3 percent.
WITH d AS (SELECT order_status, COUNT(*) AS status_count FROM shop_orders GROUP BY order_status),
     p AS (SELECT order_status, status_count,
                  CAST(status_count AS DOUBLE) / (SELECT SUM(status_count) FROM d) * 100 AS percent FROM d)
SELECT order_status, status_count, percent, percent >= 3 AS is_major FROM p
