SELECT
    order_id,
    CASE
        WHEN count(order_delivered_carrier_date) > 0 THEN 'shipped'
        WHEN count(order_approved_at) > 0 THEN 'approved'
        ELSE 'created'
    END AS stage,
    max(order_estimated_delivery_date) AS promised_by
FROM shop_orders
GROUP BY order_id
HAVING count(order_delivered_customer_date) = 0
    AND count(*) FILTER (WHERE order_status IN ('delivered', 'canceled')) = 0;
