-- Each order with its customer's state.
SELECT o.order_id, o.customer_id, c.customer_state
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
