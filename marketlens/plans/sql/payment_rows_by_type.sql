-- Payment rows per payment type.
SELECT payment_type, COUNT(*) AS payment_rows FROM order_payments GROUP BY payment_type
