-- Order lines with renamed price and price plus freight.
SELECT order_id, product_id, CAST(price AS DOUBLE) AS item_price,
       CAST(price + freight_value AS DOUBLE) AS line_total
FROM order_items
