-- Each delivered line paired with each sequence-1 payment of its order (NULL type when none).
SELECT i.order_id, i.order_item_id, p.payment_type AS primary_payment_type
FROM order_items i
JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
LEFT JOIN order_payments p ON p.order_id = i.order_id AND p.payment_sequential = 1
