-- Every line of an order paired with every payment of the order.
SELECT i.order_id, i.order_item_id, p.payment_sequential,
       CAST(i.freight_value AS DOUBLE) AS freight_value, CAST(p.payment_value AS DOUBLE) AS payment_value
FROM order_items i JOIN order_payments p ON i.order_id = p.order_id
