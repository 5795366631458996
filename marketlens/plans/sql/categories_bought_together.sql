WITH bought AS (
    SELECT DISTINCT order_id, product_category_name_english AS category
    FROM order_items JOIN products USING (product_id) JOIN category_translation USING (product_category_name)
), orders_with AS (SELECT category, count(*) AS n FROM bought GROUP BY category)
SELECT
    x.category AS category_a,
    y.category AS category_b,
    count(*) AS orders_together,
    CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM bought) / (CAST(any_value(a.n) AS DOUBLE) * any_value(b.n)) AS lift
FROM bought x
JOIN bought y ON x.order_id = y.order_id AND x.category < y.category
JOIN orders_with a ON a.category = x.category
JOIN orders_with b ON b.category = y.category
GROUP BY x.category, y.category;
