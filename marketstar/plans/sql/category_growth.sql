-- Month-over-month revenue growth per English category with an up/down/flat marker.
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
calendar AS (
    SELECT CAST(date_trunc('month', CAST(d AS DATE)) AS DATE) AS m
    FROM (SELECT MIN(CAST(order_purchase_timestamp AS DATE)) AS lo, MAX(CAST(order_purchase_timestamp AS DATE)) AS hi
          FROM shop_orders) span,
         LATERAL (SELECT UNNEST(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS d)
    WHERE lo IS NOT NULL
)
, monthly AS (
    SELECT c.category AS g, CAST(date_trunc('month', f.full_date) AS DATE) AS m, SUM(f.price) AS rev
    FROM fact f JOIN category_of c ON c.product_id = f.product_id WHERE f.full_date IS NOT NULL  GROUP BY 1, 2
),
keys AS (
    SELECT g, m FROM monthly
    UNION SELECT g, CAST(m + INTERVAL 1 MONTH AS DATE) FROM monthly
)
SELECT k.g AS category, CAST(year(k.m) AS INTEGER) AS year, CAST(month(k.m) AS INTEGER) AS month,
       CAST(cur.rev AS DECIMAL(20,2)) AS total_revenue, CAST(lm.rev AS DECIMAL(20,2)) AS revenue_lm,
       (CAST(COALESCE(cur.rev, 0) AS DOUBLE) - CAST(lm.rev AS DOUBLE)) / NULLIF(CAST(lm.rev AS DOUBLE), 0) AS growth,
       CASE WHEN (CAST(COALESCE(cur.rev, 0) AS DOUBLE) - CAST(lm.rev AS DOUBLE)) / NULLIF(CAST(lm.rev AS DOUBLE), 0) > 0 THEN 'up' WHEN (CAST(COALESCE(cur.rev, 0) AS DOUBLE) - CAST(lm.rev AS DOUBLE)) / NULLIF(CAST(lm.rev AS DOUBLE), 0) < 0 THEN 'down' WHEN (CAST(COALESCE(cur.rev, 0) AS DOUBLE) - CAST(lm.rev AS DOUBLE)) / NULLIF(CAST(lm.rev AS DOUBLE), 0) = 0 THEN 'flat' END AS direction
FROM keys k
JOIN calendar c ON c.m = k.m
LEFT JOIN monthly cur ON cur.g IS NOT DISTINCT FROM k.g AND cur.m = k.m
LEFT JOIN monthly lm ON lm.g IS NOT DISTINCT FROM k.g AND lm.m = CAST(k.m - INTERVAL 1 MONTH AS DATE)
