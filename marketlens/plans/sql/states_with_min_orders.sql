-- Customer states with at least 50 joined orders.
SELECT c.customer_state
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_state
HAVING COUNT(o.order_id) >= 50
