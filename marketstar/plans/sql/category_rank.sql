-- Rank of every category by delivered revenue in 2022, ties sharing a rank.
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
sold AS (
    SELECT c.category, SUM(f.price) AS rev FROM fact f JOIN category_of c ON c.product_id = f.product_id
    WHERE f.full_date >= DATE '2022-01-01' AND f.full_date < DATE '2023-01-01' GROUP BY c.category
)
SELECT k.category, CAST(s.rev AS DECIMAL(20,2)) AS total_revenue,
       CAST(RANK() OVER (ORDER BY COALESCE(s.rev, 0) DESC) AS INTEGER) AS category_rank
FROM categories k LEFT JOIN sold s ON s.category = k.category
