-- Top five categories with their leading customer state and its share.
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
, pairs AS (
    SELECT c.category, cu.customer_state, SUM(f.price) AS rev
    FROM fact f JOIN category_of c ON c.product_id = f.product_id
    JOIN customers cu ON cu.customer_id = f.customer_id
    WHERE cu.customer_state IS NOT NULL
    GROUP BY ALL
),
leaders AS (
    SELECT category, customer_state AS top_state, rev AS state_revenue
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY rev DESC, customer_state DESC) AS r FROM pairs)
    WHERE r = 1
),
sold AS (SELECT c.category, SUM(f.price) AS rev FROM fact f JOIN category_of c ON c.product_id = f.product_id GROUP BY c.category),
ranked AS (SELECT ROW_NUMBER() OVER (ORDER BY rev DESC, category ASC) AS position, category, rev FROM sold)
SELECT CAST(r.position AS INTEGER) AS position, r.category, CAST(r.rev AS DECIMAL(20,2)) AS total_revenue, l.top_state,
       CAST(l.state_revenue AS DOUBLE) / NULLIF(CAST(r.rev AS DOUBLE), 0) AS top_state_share
FROM ranked r LEFT JOIN leaders l ON l.category = r.category
WHERE r.position <= 5
