-- Share of delivered orders a full day or more late, per seller state; an order counts in each state that shipped one of its lines.
WITH fact AS (
    SELECT i.order_id, i.seller_id
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
),
delivery AS (
    SELECT order_id,
           date_sub('day', order_estimated_delivery_date, order_delivered_customer_date) AS delay_days
    FROM shop_orders WHERE order_status = 'delivered'
)
SELECT s.seller_state, CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS total_orders,
       CAST(COUNT(DISTINCT CASE WHEN d.delay_days > 0 THEN f.order_id END) AS BIGINT) AS late_orders,
       CAST(NULLIF(COUNT(DISTINCT CASE WHEN d.delay_days > 0 THEN f.order_id END), 0) AS DOUBLE)
           / NULLIF(COUNT(DISTINCT f.order_id), 0) AS late_rate
FROM fact f LEFT JOIN delivery d ON d.order_id = f.order_id LEFT JOIN sellers s ON s.seller_id = f.seller_id
GROUP BY s.seller_state
