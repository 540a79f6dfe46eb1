-- Total paid per order over all its payment rows.
SELECT order_id, CAST(SUM(payment_value) AS DECIMAL(20,2)) AS total_payment_value FROM order_payments GROUP BY order_id
