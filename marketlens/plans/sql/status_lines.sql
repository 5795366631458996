-- Statuses with their counts as one text, largest count first.
WITH d AS (SELECT order_status, COUNT(*) AS status_count FROM shop_orders GROUP BY order_status)
SELECT COALESCE(string_agg(COALESCE(order_status, 'None') || ': ' || CAST(status_count AS VARCHAR), chr(10)
                           ORDER BY status_count DESC, order_status ASC), '') AS statuses
FROM d
