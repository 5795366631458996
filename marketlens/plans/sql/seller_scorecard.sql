-- Per seller, whether any row or line makes an order late or canceled, averaged over its orders.
WITH lines AS (SELECT DISTINCT order_id, order_item_id, seller_id, price, shipping_limit_date FROM order_items),
judged AS (
    SELECT
        seller_id,
        l.order_id,
        bool_or(order_delivered_carrier_date > shipping_limit_date) AS handed_over_late,
        bool_or(order_delivered_customer_date > order_estimated_delivery_date) AS delivered_late,
        bool_or(order_status = 'canceled') AS canceled
    FROM lines l LEFT JOIN shop_orders o ON o.order_id = l.order_id
    GROUP BY ALL
),
sales AS (SELECT seller_id, sum(price)::DOUBLE AS sales FROM lines GROUP BY ALL)
SELECT
    seller_id,
    count(*) AS orders,
    any_value(sales) AS sales,
    avg(handed_over_late::INT) AS late_handover_share,
    avg(delivered_late::INT) AS late_delivery_share,
    avg(canceled::INT) AS canceled_share
FROM judged JOIN sales USING (seller_id)
GROUP BY seller_id
