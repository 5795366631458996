-- Unrounded days from purchase to delivery.
SELECT order_id,
       (CAST(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS DOUBLE) / 1000000)
           / 86400 AS delivery_days
FROM shop_orders
