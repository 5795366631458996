-- Unrounded mean freight per line per seller.
SELECT seller_id, CAST(SUM(freight_value) AS DOUBLE) / COUNT(freight_value) AS avg_freight
FROM order_items GROUP BY seller_id
