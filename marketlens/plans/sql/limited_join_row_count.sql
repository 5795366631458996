-- Rows kept when the order-customer-payment join is cut to 1000 rows.
SELECT CAST(LEAST(1000, COUNT(*)) AS BIGINT) AS row_count
FROM shop_orders o
JOIN customers c ON o.customer_id = c.customer_id
JOIN order_payments p ON o.order_id = p.order_id
