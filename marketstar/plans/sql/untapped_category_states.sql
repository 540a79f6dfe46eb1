-- Revenue of every category in every state against what both totals lead one to expect.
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
lines AS (
    SELECT category, customer_state, COALESCE(price, 0) AS price
    FROM fact JOIN category_of USING (product_id) JOIN customers USING (customer_id) WHERE customer_state IS NOT NULL
),
pairs AS (
    SELECT c.category, s.customer_state,
           COALESCE((SELECT SUM(price) FROM lines l WHERE l.category = c.category AND l.customer_state = s.customer_state), 0) AS revenue,
           CAST((SELECT SUM(price) FROM lines l WHERE l.customer_state = s.customer_state) AS DOUBLE)
           * CAST((SELECT SUM(price) FROM lines l WHERE l.category = c.category) AS DOUBLE)
           / NULLIF(CAST((SELECT SUM(price) FROM lines) AS DOUBLE), 0) AS expected
    FROM (SELECT DISTINCT category FROM lines) c CROSS JOIN (SELECT DISTINCT customer_state FROM lines) s
)
SELECT category, customer_state, CAST(revenue AS DECIMAL(20,2)) AS total_revenue, expected AS expected_revenue,
       CAST(revenue AS DOUBLE) / NULLIF(expected, 0) AS revenue_index
FROM pairs
