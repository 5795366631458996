-- Order rows per stored status.
SELECT order_status, COUNT(*) AS status_count
FROM shop_orders
GROUP BY order_status
ORDER BY status_count DESC
