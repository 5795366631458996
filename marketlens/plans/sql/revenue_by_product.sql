-- Summed line price per product.
SELECT product_id, CAST(SUM(price) AS DOUBLE) AS revenue FROM order_items GROUP BY product_id
