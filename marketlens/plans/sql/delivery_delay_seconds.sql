-- Signed seconds between actual and estimated delivery.
SELECT order_id,
       CAST(epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date) AS DOUBLE) / 1000000
           AS delay_seconds
FROM shop_orders
