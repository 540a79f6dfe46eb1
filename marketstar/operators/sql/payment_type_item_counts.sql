-- Fact rows per primary payment type, the missing type included.
SELECT p.payment_type AS primary_payment_type, CAST(COUNT(*) AS BIGINT) AS item_count
FROM order_items i
JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
LEFT JOIN order_payments p ON p.order_id = i.order_id AND p.payment_sequential = 1
GROUP BY p.payment_type
