-- One row per order id, preferring the delivered row with a delivery date, then the latest times.
WITH ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY order_id
               ORDER BY CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
                             THEN 1 ELSE 0 END DESC,
                        order_delivered_customer_date DESC NULLS LAST,
                        order_delivered_carrier_date DESC NULLS LAST,
                        order_approved_at DESC NULLS LAST,
                        order_purchase_timestamp DESC NULLS LAST,
                        order_estimated_delivery_date DESC NULLS LAST,
                        order_status DESC NULLS LAST,
                        customer_id DESC NULLS LAST
           ) AS rn
    FROM shop_orders
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM ranked
WHERE rn = 1
