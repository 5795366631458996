-- yyyy-MM label of each order's purchase month.
SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS month_label FROM shop_orders
