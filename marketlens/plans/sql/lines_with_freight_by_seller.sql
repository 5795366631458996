-- Lines with a freight value per seller.
SELECT seller_id, COUNT(freight_value) AS lines_with_freight FROM order_items GROUP BY seller_id
