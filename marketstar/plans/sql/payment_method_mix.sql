-- Share of delivered orders per primary payment type.
WITH fact AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, o.customer_id,
           CAST(o.order_purchase_timestamp AS DATE) AS full_date, p.payment_type AS primary_payment_type
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN order_payments p ON p.order_id = i.order_id AND p.payment_sequential = 1
)
SELECT primary_payment_type, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(COUNT(DISTINCT order_id) AS DOUBLE) / NULLIF((SELECT COUNT(DISTINCT order_id) FROM fact), 0) AS share
FROM fact GROUP BY primary_payment_type
