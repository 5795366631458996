-- Order lines once per listing of their seller.
SELECT i.order_id, i.order_item_id, i.seller_id, CAST(i.freight_value AS DOUBLE) AS freight_value
FROM order_items i JOIN sellers s ON i.seller_id = s.seller_id
