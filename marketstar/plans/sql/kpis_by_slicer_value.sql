-- Revenue, orders and order value for every value of every slicer.
WITH fact AS (
    SELECT i.order_id, i.product_id, i.seller_id, i.price, i.shipping_limit_date, o.customer_id,
           CAST(o.order_purchase_timestamp AS DATE) AS full_date, p.payment_type AS primary_payment_type
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN order_payments p ON p.order_id = i.order_id AND p.payment_sequential = 1
),
category_of AS (
    SELECT p.product_id, COALESCE(t.product_category_name_english, p.product_category_name, 'unknown') AS category
    FROM products p LEFT JOIN category_translation t USING (product_category_name)
),
buyer AS (
    SELECT o.customer_id, SUM(i.price) AS revenue
    FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered' GROUP BY o.customer_id
),
segment_of AS (
    SELECT c.customer_id, c.customer_state,
           CASE WHEN CAST(COALESCE(b.revenue, 0) AS DOUBLE) >= (SELECT quantile_cont(CAST(revenue AS DOUBLE), 0.8) FROM buyer)
                THEN 'Top 20%' ELSE 'Others' END AS customer_segment
    FROM customers c LEFT JOIN buyer b USING (customer_id)
),
wide AS (
    SELECT f.order_id, f.price, rpad(monthname(full_date), 9, ' ') AS month_name, rpad(dayname(full_date), 9, ' ') AS day_of_week,
           g.customer_state, g.customer_segment, c.category, s.seller_state, f.primary_payment_type
    FROM fact f LEFT JOIN segment_of g USING (customer_id) LEFT JOIN category_of c USING (product_id) LEFT JOIN sellers s USING (seller_id)
),
chosen AS (
    SELECT 'month_name' AS slicer, month_name AS member, order_id, price FROM wide
    UNION ALL
    SELECT 'day_of_week' AS slicer, day_of_week AS member, order_id, price FROM wide
    UNION ALL
    SELECT 'customer_state' AS slicer, customer_state AS member, order_id, price FROM wide
    UNION ALL
    SELECT 'customer_segment' AS slicer, customer_segment AS member, order_id, price FROM wide
    UNION ALL
    SELECT 'category' AS slicer, category AS member, order_id, price FROM wide
    UNION ALL
    SELECT 'seller_state' AS slicer, seller_state AS member, order_id, price FROM wide
    UNION ALL
    SELECT 'primary_payment_type' AS slicer, primary_payment_type AS member, order_id, price FROM wide
)
SELECT slicer, member, CAST(SUM(price) AS DECIMAL(20,2)) AS total_revenue, COUNT(DISTINCT order_id) AS total_orders,
       CAST(SUM(price) AS DOUBLE) / COUNT(DISTINCT order_id) AS aov
FROM chosen GROUP BY slicer, member
