-- Customers graded by rank: the rank less one is the number of customers with a smaller value.
WITH bought AS (
    SELECT customer_id, order_id, max(order_purchase_timestamp) AS bought
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
),
totals AS (
    SELECT order_id, sum(price) AS price FROM (SELECT DISTINCT order_id, order_item_id, price FROM order_items) GROUP BY ALL
),
customers_seen AS (
    SELECT customer_id, max(bought) AS last_purchase, count(*) AS orders, coalesce(sum(price), 0)::DOUBLE AS spent
    FROM bought LEFT JOIN totals USING (order_id)
    GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS value_score
FROM customers_seen
