-- Per seller: revenue, lines, orders, late rate and mean review score of its orders.
WITH full_fact AS (
    SELECT i.order_id, i.order_item_id, i.product_id, o.customer_id, i.seller_id,
           CAST(o.order_purchase_timestamp AS DATE) AS full_date, i.price, i.freight_value,
           CAST(t.total_payment_value AS DECIMAL(20,2)) AS total_payment_value,
           p.payment_type AS primary_payment_type, CAST(r.avg_review_score AS DOUBLE) AS avg_review_score
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN order_payments p ON p.order_id = i.order_id AND p.payment_sequential = 1
    LEFT JOIN (SELECT order_id, SUM(payment_value) AS total_payment_value FROM order_payments GROUP BY order_id) t ON t.order_id = i.order_id
    LEFT JOIN (SELECT order_id, AVG(review_score) AS avg_review_score FROM order_reviews GROUP BY order_id) r ON r.order_id = i.order_id
),
delivery AS (
    SELECT order_id,
           date_sub('day', order_estimated_delivery_date, order_delivered_customer_date) AS delay_days,
           date_sub('day', order_purchase_timestamp, order_delivered_customer_date) AS delivery_days
    FROM shop_orders WHERE order_status = 'delivered'
)
, per_order AS (
    SELECT seller_id, order_id, SUM(price) AS rev, COUNT(*) AS lines, ANY_VALUE(avg_review_score) AS score
    FROM full_fact GROUP BY seller_id, order_id
)
SELECT po.seller_id, s.seller_state, CAST(SUM(po.rev) AS DECIMAL(20,2)) AS total_revenue,
       CAST(SUM(po.lines) AS BIGINT) AS item_count, CAST(COUNT(*) AS BIGINT) AS total_orders,
       CAST(NULLIF(COUNT(*) FILTER (WHERE d.delay_days > 0), 0) AS DOUBLE) / NULLIF(COUNT(*), 0) AS late_rate,
       CAST(AVG(po.score) AS DOUBLE) AS avg_review_score
FROM per_order po
LEFT JOIN delivery d ON d.order_id = po.order_id
LEFT JOIN sellers s ON s.seller_id = po.seller_id
GROUP BY po.seller_id, s.seller_state
