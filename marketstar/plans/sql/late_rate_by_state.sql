-- Share of delivered orders a full day or more late, per customer state.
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
SELECT cu.customer_state, CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS total_orders,
       CAST(COUNT(DISTINCT CASE WHEN d.delay_days > 0 THEN f.order_id END) AS BIGINT) AS late_orders,
       CAST(NULLIF(COUNT(DISTINCT CASE WHEN d.delay_days > 0 THEN f.order_id END), 0) AS DOUBLE)
           / NULLIF(COUNT(DISTINCT f.order_id), 0) AS late_rate
FROM fact f LEFT JOIN delivery d ON d.order_id = f.order_id LEFT JOIN customers cu ON cu.customer_id = f.customer_id
GROUP BY cu.customer_state
