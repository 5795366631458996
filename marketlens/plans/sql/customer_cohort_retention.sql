WITH months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY customer_id)
SELECT
    cohort_month,
    CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
    count(*) AS customers,
    count(*) / (SELECT count(*) FROM cohorts c WHERE c.cohort_month = cohorts.cohort_month) AS retention
FROM months JOIN cohorts USING (customer_id)
GROUP BY cohort_month, month;
