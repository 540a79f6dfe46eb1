-- Products of the top category with revenue, orders and lines.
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
, sold AS (SELECT c.category, SUM(f.price) AS rev FROM fact f JOIN category_of c ON c.product_id = f.product_id GROUP BY c.category),
chosen AS (SELECT category FROM sold ORDER BY rev DESC, category ASC LIMIT 1)
SELECT f.product_id, CAST(SUM(f.price) AS DECIMAL(20,2)) AS total_revenue,
       CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS total_orders, CAST(COUNT(*) AS BIGINT) AS item_count
FROM fact f JOIN category_of c ON c.product_id = f.product_id
WHERE c.category = (SELECT category FROM chosen)
GROUP BY f.product_id
