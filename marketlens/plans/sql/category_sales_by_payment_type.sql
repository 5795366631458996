-- The price of each line, divided among the payment types of its order.
WITH lines AS (SELECT DISTINCT order_id, order_item_id, product_id, price FROM order_items WHERE price IS NOT NULL),
paid AS (
    SELECT order_id, payment_type, sum(payment_value) AS amount
    FROM (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_value FROM order_payments)
    WHERE payment_value > 0
    GROUP BY ALL
),
parts AS (SELECT order_id, payment_type, amount::DOUBLE / sum(amount) OVER (PARTITION BY order_id) AS part FROM paid)
SELECT product_category_name_english AS category_name, payment_type, sum(price::DOUBLE * coalesce(part, 1)) AS sales
FROM lines
JOIN products USING (product_id)
JOIN category_translation USING (product_category_name)
LEFT JOIN parts USING (order_id)
GROUP BY ALL
