-- Chart label per status: name, count and one-decimal percentage.
WITH d AS (SELECT order_status, COUNT(*) AS status_count FROM shop_orders GROUP BY order_status),
     p AS (SELECT order_status, status_count,
                  CAST(status_count AS DOUBLE) / (SELECT SUM(status_count) FROM d) * 100 AS percent FROM d)
SELECT order_status, status_count,
       COALESCE(order_status, 'None') || chr(10) || CAST(status_count AS VARCHAR)
           || ' (' || printf('%.1f', percent) || '%)' AS label
FROM p
