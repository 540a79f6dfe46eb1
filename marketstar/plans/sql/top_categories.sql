-- The ten English categories with the most delivered revenue.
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
, sold AS (
    SELECT c.category, SUM(f.price) AS rev FROM fact f JOIN category_of c ON c.product_id = f.product_id
     GROUP BY c.category
),
ranked AS (SELECT ROW_NUMBER() OVER (ORDER BY rev DESC, category ASC) AS position, category, rev FROM sold)
SELECT CAST(position AS INTEGER) AS position, category, CAST(rev AS DECIMAL(20,2)) AS total_revenue
FROM ranked WHERE position <= 10
