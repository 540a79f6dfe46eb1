-- The item fact: delivered lines paired with each sequence-1 payment, per-order payment total and review mean.
WITH totals AS (SELECT order_id, SUM(payment_value) AS total_payment_value FROM order_payments GROUP BY order_id),
reviews AS (SELECT order_id, AVG(review_score) AS avg_review_score FROM order_reviews GROUP BY order_id)
SELECT i.order_id, i.order_item_id, i.product_id, o.customer_id, i.seller_id,
       CAST(o.order_purchase_timestamp AS DATE) AS full_date, i.price, i.freight_value,
       CAST(t.total_payment_value AS DECIMAL(20,2)) AS total_payment_value,
       p.payment_type AS primary_payment_type,
       CAST(r.avg_review_score AS DOUBLE) AS avg_review_score
FROM order_items i
JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
LEFT JOIN order_payments p ON p.order_id = i.order_id AND p.payment_sequential = 1
LEFT JOIN totals t ON t.order_id = i.order_id
LEFT JOIN reviews r ON r.order_id = i.order_id
