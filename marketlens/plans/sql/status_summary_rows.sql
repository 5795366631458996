-- Major statuses plus one Other row for those under 3 percent.
WITH d AS (SELECT order_status, COUNT(*) AS status_count FROM shop_orders GROUP BY order_status),
     p AS (SELECT order_status, status_count,
                  CAST(status_count AS DOUBLE) / (SELECT SUM(status_count) FROM d) * 100 AS percent FROM d)
SELECT order_status, status_count, false AS is_other FROM p WHERE percent >= 3
UNION ALL
SELECT 'Other', CAST(SUM(status_count) AS BIGINT), true FROM p WHERE percent < 3 HAVING COUNT(*) > 0
