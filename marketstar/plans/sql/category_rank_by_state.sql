-- Within each customer state with sales, rank every category by revenue.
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
)
, categories AS (SELECT DISTINCT category FROM category_of),
rows_ AS (
    SELECT cu.customer_state, c.category, f.price
    FROM fact f LEFT JOIN customers cu ON cu.customer_id = f.customer_id
    LEFT JOIN category_of c ON c.product_id = f.product_id
),
states AS (SELECT DISTINCT customer_state FROM rows_),
sold AS (SELECT customer_state, category, SUM(price) AS rev FROM rows_ WHERE category IS NOT NULL GROUP BY ALL)
SELECT st.customer_state, k.category, CAST(s.rev AS DECIMAL(20,2)) AS total_revenue,
       CAST(RANK() OVER (PARTITION BY st.customer_state ORDER BY COALESCE(s.rev, 0) DESC) AS INTEGER) AS category_rank
FROM states st CROSS JOIN categories k
LEFT JOIN sold s ON s.customer_state IS NOT DISTINCT FROM st.customer_state AND s.category = k.category
