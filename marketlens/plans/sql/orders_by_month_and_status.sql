-- Order rows per purchase month and status.
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, order_status, COUNT(*) AS orders
FROM shop_orders GROUP BY 1, 2
