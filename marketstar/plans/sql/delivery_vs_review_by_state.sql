-- Per customer state: mean delivery days, delay and review score, each order once.
WITH fact AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, o.customer_id,
           CAST(o.order_purchase_timestamp AS DATE) AS full_date, p.payment_type AS primary_payment_type
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN order_payments p ON p.order_id = i.order_id AND p.payment_sequential = 1
),
delivery AS (
    SELECT order_id,
           date_sub('day', order_estimated_delivery_date, order_delivered_customer_date) AS delay_days,
           date_sub('day', order_purchase_timestamp, order_delivered_customer_date) AS delivery_days
    FROM shop_orders WHERE order_status = 'delivered'
)
, reviews AS (SELECT order_id, AVG(review_score) AS score FROM order_reviews GROUP BY order_id),
orders_ AS (SELECT DISTINCT order_id, customer_id FROM fact)
SELECT cu.customer_state, CAST(AVG(d.delivery_days) AS DOUBLE) AS avg_delivery_days,
       CAST(AVG(d.delay_days) AS DOUBLE) AS avg_delay_days, CAST(AVG(r.score) AS DOUBLE) AS avg_review_score,
       CAST(COUNT(*) AS BIGINT) AS total_orders
FROM orders_ o
LEFT JOIN customers cu ON cu.customer_id = o.customer_id
LEFT JOIN delivery d ON d.order_id = o.order_id
LEFT JOIN reviews r ON r.order_id = o.order_id
GROUP BY cu.customer_state
