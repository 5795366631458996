-- Calendar month of each order's purchase time.
SELECT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month FROM shop_orders
