-- Fact rows with category, customer state and segment, seller state, year and month.
WITH fact AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, o.customer_id,
           CAST(o.order_purchase_timestamp AS DATE) AS full_date, p.payment_type AS primary_payment_type
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN order_payments p ON p.order_id = i.order_id AND p.payment_sequential = 1
),
category_of AS (
    SELECT p.product_id, COALESCE(t.product_category_name_english, p.product_category_name, 'unknown') AS category
    FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
),
buyer AS (
    SELECT o.customer_id, SUM(i.price) AS total_revenue
    FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
    WHERE o.order_status = 'delivered' GROUP BY o.customer_id
),
segment_of AS (
    SELECT c.customer_id, c.customer_state,
           CASE WHEN CAST(COALESCE(b.total_revenue, 0) AS DOUBLE)
                     >= (SELECT quantile_cont(CAST(total_revenue AS DOUBLE), 0.8) FROM buyer)
                THEN 'Top 20%' ELSE 'Others' END AS customer_segment
    FROM customers c LEFT JOIN buyer b ON b.customer_id = c.customer_id
)
SELECT f.order_id, f.order_item_id, f.price, f.full_date, c.category, s.customer_state, s.customer_segment,
       se.seller_state, CAST(year(f.full_date) AS INTEGER) AS year, CAST(month(f.full_date) AS INTEGER) AS month
FROM fact f
LEFT JOIN category_of c ON c.product_id = f.product_id
LEFT JOIN segment_of s ON s.customer_id = f.customer_id
LEFT JOIN sellers se ON se.seller_id = f.seller_id
