WITH days AS (
    SELECT DISTINCT seller_id, CAST(order_purchase_timestamp AS DATE) AS day
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
), gaps AS (SELECT seller_id, day, lead(day) OVER (PARTITION BY seller_id ORDER BY day) AS next_day FROM days)
SELECT
    seller_id,
    day AS last_sale_day,
    next_day AS next_sale_day,
    CAST(coalesce(next_day, (SELECT max(CAST(order_purchase_timestamp AS DATE)) FROM shop_orders)) - day AS INTEGER) AS idle_days
FROM gaps
WHERE idle_days >= 30;
