-- The ten sellers with the most order lines.
SELECT seller_id, COUNT(*) AS line_count
FROM order_items
GROUP BY seller_id
ORDER BY line_count DESC, seller_id ASC NULLS LAST
LIMIT 10
