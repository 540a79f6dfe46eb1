-- Rows whose text is longer than its declared length, per table and column.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(customer_id) > 50) AS BIGINT) AS bad_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(customer_unique_id) > 50) AS BIGINT) AS bad_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, CAST(COUNT(*) FILTER (WHERE length(customer_zip_code_prefix) > 10) AS BIGINT) AS bad_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, CAST(COUNT(*) FILTER (WHERE length(customer_city) > 100) AS BIGINT) AS bad_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, CAST(COUNT(*) FILTER (WHERE length(customer_state) > 5) AS BIGINT) AS bad_rows FROM customers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(seller_id) > 50) AS BIGINT) AS bad_rows FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, CAST(COUNT(*) FILTER (WHERE length(seller_zip_code_prefix) > 10) AS BIGINT) AS bad_rows FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, CAST(COUNT(*) FILTER (WHERE length(seller_city) > 100) AS BIGINT) AS bad_rows FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, CAST(COUNT(*) FILTER (WHERE length(seller_state) > 5) AS BIGINT) AS bad_rows FROM sellers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(product_id) > 50) AS BIGINT) AS bad_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, CAST(COUNT(*) FILTER (WHERE length(product_category_name) > 100) AS BIGINT) AS bad_rows FROM products
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, CAST(COUNT(*) FILTER (WHERE length(product_category_name) > 100) AS BIGINT) AS bad_rows FROM category_translation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, CAST(COUNT(*) FILTER (WHERE length(product_category_name_english) > 100) AS BIGINT) AS bad_rows FROM category_translation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, CAST(COUNT(*) FILTER (WHERE length(geolocation_zip_code_prefix) > 10) AS BIGINT) AS bad_rows FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, CAST(COUNT(*) FILTER (WHERE length(geolocation_city) > 100) AS BIGINT) AS bad_rows FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, CAST(COUNT(*) FILTER (WHERE length(geolocation_state) > 5) AS BIGINT) AS bad_rows FROM geolocation
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(order_id) > 50) AS BIGINT) AS bad_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(customer_id) > 50) AS BIGINT) AS bad_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, CAST(COUNT(*) FILTER (WHERE length(order_status) > 20) AS BIGINT) AS bad_rows FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(order_id) > 50) AS BIGINT) AS bad_rows FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(product_id) > 50) AS BIGINT) AS bad_rows FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(seller_id) > 50) AS BIGINT) AS bad_rows FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(order_id) > 50) AS BIGINT) AS bad_rows FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, CAST(COUNT(*) FILTER (WHERE length(payment_type) > 30) AS BIGINT) AS bad_rows FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(review_id) > 50) AS BIGINT) AS bad_rows FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(order_id) > 50) AS BIGINT) AS bad_rows FROM order_reviews
