-- Null and repeated intended keys per raw table.
WITH keyed AS (
    SELECT 'customers' AS table_name, customer_id IS NULL AS any_null, customer_id AS k1, NULL AS k2 FROM customers
    UNION ALL SELECT 'sellers', seller_id IS NULL, seller_id, NULL FROM sellers
    UNION ALL SELECT 'products', product_id IS NULL, product_id, NULL FROM products
    UNION ALL SELECT 'category_translation', product_category_name IS NULL, product_category_name, NULL FROM category_translation
    UNION ALL SELECT 'shop_orders', order_id IS NULL, order_id, NULL FROM shop_orders
    UNION ALL SELECT 'order_items', order_id IS NULL OR order_item_id IS NULL, order_id, CAST(order_item_id AS VARCHAR) FROM order_items
    UNION ALL SELECT 'order_payments', order_id IS NULL OR payment_sequential IS NULL, order_id, CAST(payment_sequential AS VARCHAR) FROM order_payments
    UNION ALL SELECT 'order_reviews', review_id IS NULL OR order_id IS NULL, review_id, order_id FROM order_reviews
),
per_key AS (
    SELECT table_name, any_null, k1, k2, COUNT(*) AS n FROM keyed GROUP BY table_name, any_null, k1, k2
)
SELECT table_name,
       CAST(COALESCE(SUM(CASE WHEN any_null THEN n END), 0) AS BIGINT) AS null_keys,
       CAST(COUNT(CASE WHEN NOT any_null AND n > 1 THEN 1 END) AS BIGINT) AS duplicate_keys
FROM per_key
GROUP BY table_name
