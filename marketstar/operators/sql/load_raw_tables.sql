-- Load report: row count and the four checks per raw table; loaded when all checks are 0.
WITH counts AS (
    SELECT 'customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE COALESCE(length(customer_id) > 50 OR length(customer_unique_id) > 50 OR length(customer_zip_code_prefix) > 10 OR length(customer_city) > 100 OR length(customer_state) > 5, FALSE)) AS BIGINT) AS limit_violations FROM customers
    UNION ALL
    SELECT 'sellers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE COALESCE(length(seller_id) > 50 OR length(seller_zip_code_prefix) > 10 OR length(seller_city) > 100 OR length(seller_state) > 5, FALSE)) AS BIGINT) AS limit_violations FROM sellers
    UNION ALL
    SELECT 'products' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE COALESCE(length(product_id) > 50 OR length(product_category_name) > 100, FALSE)) AS BIGINT) AS limit_violations FROM products
    UNION ALL
    SELECT 'category_translation' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE COALESCE(length(product_category_name) > 100 OR length(product_category_name_english) > 100, FALSE)) AS BIGINT) AS limit_violations FROM category_translation
    UNION ALL
    SELECT 'geolocation' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE COALESCE(length(geolocation_zip_code_prefix) > 10 OR length(geolocation_city) > 100 OR length(geolocation_state) > 5, FALSE)) AS BIGINT) AS limit_violations FROM geolocation
    UNION ALL
    SELECT 'shop_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE COALESCE(length(order_id) > 50 OR length(customer_id) > 50 OR length(order_status) > 20, FALSE)) AS BIGINT) AS limit_violations FROM shop_orders
    UNION ALL
    SELECT 'order_items' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE COALESCE(length(order_id) > 50 OR length(product_id) > 50 OR length(seller_id) > 50, FALSE)) AS BIGINT) AS limit_violations FROM order_items
    UNION ALL
    SELECT 'order_payments' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE COALESCE(length(order_id) > 50 OR length(payment_type) > 30, FALSE)) AS BIGINT) AS limit_violations FROM order_payments
    UNION ALL
    SELECT 'order_reviews' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE COALESCE(length(review_id) > 50 OR length(order_id) > 50, FALSE)) AS BIGINT) AS limit_violations FROM order_reviews
),
keyed AS (
    SELECT 'customers' AS table_name, customer_id IS NULL AS any_null, customer_id AS k1, NULL AS k2 FROM customers
    UNION ALL SELECT 'sellers', seller_id IS NULL, seller_id, NULL FROM sellers
    UNION ALL SELECT 'products', product_id IS NULL, product_id, NULL FROM products
    UNION ALL SELECT 'category_translation', product_category_name IS NULL, product_category_name, NULL FROM category_translation
    UNION ALL SELECT 'shop_orders', order_id IS NULL, order_id, NULL FROM shop_orders
    UNION ALL SELECT 'order_items', order_id IS NULL OR order_item_id IS NULL, order_id, CAST(order_item_id AS VARCHAR) FROM order_items
    UNION ALL SELECT 'order_payments', order_id IS NULL OR payment_sequential IS NULL, order_id, CAST(payment_sequential AS VARCHAR) FROM order_payments
    UNION ALL SELECT 'order_reviews', review_id IS NULL OR order_id IS NULL, review_id, order_id FROM order_reviews
),
per_key AS (SELECT table_name, any_null, k1, k2, COUNT(*) AS n FROM keyed GROUP BY ALL),
key_checks AS (
    SELECT table_name,
           COALESCE(SUM(CASE WHEN any_null THEN n END), 0) AS null_keys,
           COUNT(CASE WHEN NOT any_null AND n > 1 THEN 1 END) AS duplicate_keys
    FROM per_key GROUP BY table_name
),
orphans AS (
    SELECT 'shop_orders' AS table_name, COUNT(*) AS n FROM shop_orders c
        WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
    UNION ALL SELECT 'order_items', COUNT(*) FROM order_items c
        WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
    UNION ALL SELECT 'order_items', COUNT(*) FROM order_items c
        WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
    UNION ALL SELECT 'order_items', COUNT(*) FROM order_items c
        WHERE c.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id)
    UNION ALL SELECT 'order_payments', COUNT(*) FROM order_payments c
        WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
    UNION ALL SELECT 'order_reviews', COUNT(*) FROM order_reviews c
        WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
),
orphan_checks AS (SELECT table_name, SUM(n) AS orphan_rows FROM orphans GROUP BY table_name)
SELECT c.table_name,
       c.row_count,
       CAST(COALESCE(k.null_keys, 0) AS BIGINT) AS null_keys,
       CAST(COALESCE(k.duplicate_keys, 0) AS BIGINT) AS duplicate_keys,
       CAST(COALESCE(o.orphan_rows, 0) AS BIGINT) AS orphan_rows,
       c.limit_violations,
       COALESCE(k.null_keys, 0) = 0 AND COALESCE(k.duplicate_keys, 0) = 0
           AND COALESCE(o.orphan_rows, 0) = 0 AND c.limit_violations = 0 AS loaded
FROM counts c
LEFT JOIN key_checks k ON k.table_name = c.table_name
LEFT JOIN orphan_checks o ON o.table_name = c.table_name
