WITH lines AS (
    SELECT order_id, count(*) AS n, sum(price + freight_value) AS total, count(price + freight_value) AS priced
    FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items)
    GROUP BY order_id
), paid AS (
    SELECT order_id, count(*) AS n, sum(payment_value) AS total, count(payment_value) AS valued
    FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments)
    GROUP BY order_id
), listed AS (SELECT DISTINCT order_id FROM shop_orders)
SELECT
    order_id,
    listed.order_id IS NOT NULL AS order_listed,
    coalesce(lines.n, 0) AS line_count,
    coalesce(paid.n, 0) AS payment_count,
    CAST(CASE WHEN lines.priced = lines.n THEN lines.total END AS DOUBLE) AS charged,
    CAST(CASE WHEN paid.valued = paid.n THEN paid.total END AS DOUBLE) AS paid,
    CAST(CASE WHEN lines.priced = lines.n AND paid.valued = paid.n THEN paid.total - lines.total END AS DOUBLE) AS difference
FROM listed FULL JOIN lines USING (order_id) FULL JOIN paid USING (order_id);
