-- Pie slices of the status distribution with statuses under 3 percent folded into Other.
WITH d AS (SELECT order_status, COUNT(*) AS status_count FROM shop_orders GROUP BY order_status),
     tot AS (SELECT SUM(status_count) AS total FROM d),
     p AS (SELECT order_status, status_count,
                  CAST(status_count AS DOUBLE) / (SELECT total FROM tot) * 100 AS percent FROM d),
     kept AS (
         SELECT COALESCE(order_status, 'None') AS slice, false AS is_other, status_count AS value, percent,
                COALESCE(order_status, 'None') || chr(10) || CAST(status_count AS VARCHAR)
                    || ' (' || printf('%.1f', percent) || '%)' AS label,
                order_status AS k
         FROM p WHERE percent >= 3
     ),
     other AS (
         SELECT 'Other' AS slice, true AS is_other, CAST(SUM(status_count) AS BIGINT) AS value,
                CAST(SUM(status_count) AS DOUBLE) / (SELECT total FROM tot) * 100 AS percent,
                string_agg(COALESCE(order_status, 'None') || ': ' || CAST(status_count AS VARCHAR)
                               || ' (' || printf('%.1f', percent) || '%)', chr(10)
                           ORDER BY status_count DESC, order_status ASC) AS lines,
                CAST(NULL AS VARCHAR) AS k
         FROM p WHERE percent < 3 HAVING COUNT(*) > 0
     ),
     u AS (
         SELECT slice, is_other, value, percent, label, k FROM kept
         UNION ALL
         SELECT slice, is_other, value, percent,
                'Other' || chr(10) || CAST(value AS VARCHAR) || ' (' || printf('%.1f', percent) || '%)'
                    || chr(10) || '---' || chr(10) || lines,
                k
         FROM other
     )
SELECT CAST(row_number() OVER (ORDER BY is_other, value DESC, k ASC NULLS FIRST) AS INTEGER) AS position,
       slice, is_other, value, percent, label
FROM u
