-- Buyers by the month of their first delivered order, and how many of them bought in each later month.
WITH fact AS (
    SELECT i.order_id, i.product_id, i.seller_id, i.price, i.shipping_limit_date, o.customer_id,
           CAST(o.order_purchase_timestamp AS DATE) AS full_date, p.payment_type AS primary_payment_type
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN order_payments p ON p.order_id = i.order_id AND p.payment_sequential = 1
),
bought AS (
    SELECT c.customer_unique_id AS person, date_trunc('month', f.full_date) AS month, f.price
    FROM fact f JOIN customers c USING (customer_id) WHERE c.customer_unique_id IS NOT NULL AND f.full_date IS NOT NULL
),
cohorts AS (SELECT person, MIN(month) AS cohort_month FROM bought GROUP BY person),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       ANY_VALUE(cohort_size) AS cohort_size, COUNT(DISTINCT person) AS active_buyers,
       COUNT(DISTINCT person) / CAST(ANY_VALUE(cohort_size) AS DOUBLE) AS retention, CAST(SUM(price) AS DECIMAL(20,2)) AS total_revenue
FROM bought JOIN cohorts USING (person) JOIN sizes USING (cohort_month) GROUP BY cohort_month, date_diff('month', cohort_month, month)
