-- Orders of any status with a delivery date.
SELECT order_id, order_status, order_delivered_customer_date
FROM shop_orders
WHERE order_delivered_customer_date IS NOT NULL
