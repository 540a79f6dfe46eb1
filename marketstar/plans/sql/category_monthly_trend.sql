-- Revenue per English category, year and month.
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
SELECT c.category, CAST(year(f.full_date) AS INTEGER) AS year, CAST(month(f.full_date) AS INTEGER) AS month,
       CAST(SUM(f.price) AS DECIMAL(20,2)) AS total_revenue
FROM fact f LEFT JOIN category_of c ON c.product_id = f.product_id
GROUP BY 1, 2, 3
