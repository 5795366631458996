-- Order lines with the English category name of their product.
SELECT i.order_id, i.order_item_id, i.product_id, t.product_category_name_english
FROM order_items i
JOIN products p ON i.product_id = p.product_id
JOIN category_translation t ON p.product_category_name = t.product_category_name
