-- Delivered orders with a delivery date.
SELECT order_id, order_status, order_delivered_customer_date
FROM shop_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
