WITH stored AS (
    SELECT product_category_name, count(*) AS product_count
    FROM products
    WHERE product_category_name IS NOT NULL
        AND product_category_name NOT IN (SELECT product_category_name FROM category_translation)
    GROUP BY product_category_name
)
SELECT
    s.product_category_name,
    c.product_category_name AS matched_name,
    c.product_category_name_english AS category_name,
    CAST(levenshtein(lower(trim(s.product_category_name)), lower(trim(c.product_category_name))) AS INTEGER) AS typing_errors,
    product_count
FROM stored s
LEFT JOIN category_translation c
    ON levenshtein(lower(trim(s.product_category_name)), lower(trim(c.product_category_name))) <= 1;
