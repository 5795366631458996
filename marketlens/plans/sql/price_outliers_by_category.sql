WITH lines AS (
    SELECT order_id, order_item_id, product_category_name_english AS category_name, price
    FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items)
    JOIN products USING (product_id) JOIN category_translation USING (product_category_name)
    WHERE price IS NOT NULL
), ranked AS (
    SELECT category_name, price,
        row_number() OVER (PARTITION BY category_name ORDER BY price) AS place,
        count(*) OVER (PARTITION BY category_name) AS n
    FROM lines
), medians AS (
    SELECT category_name, sum(price) * (2 // count(*)) AS doubled
    FROM ranked WHERE place IN ((n + 1) // 2, n // 2 + 1)
    GROUP BY category_name
)
SELECT order_id, order_item_id, category_name, CAST(price AS DOUBLE) AS price, CAST(doubled AS DOUBLE) / 2 AS median_price
FROM lines JOIN medians USING (category_name)
WHERE doubled > 0 AND (2 * price >= 10 * doubled OR 20 * price <= doubled);
