-- Fact rows against delivered lines, distinct line keys, and whether payments fanned out.
WITH lines AS (
    SELECT i.* FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
),
fact AS (
    SELECT l.order_id, l.order_item_id FROM lines l
    LEFT JOIN order_payments p ON p.order_id = l.order_id AND p.payment_sequential = 1
)
SELECT CAST((SELECT COUNT(*) FROM fact) AS BIGINT) AS fact_rows,
       CAST((SELECT COUNT(*) FROM lines) AS BIGINT) AS expected_rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT order_id, order_item_id FROM fact WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS BIGINT) AS distinct_keys,
       (SELECT COUNT(*) FROM fact) > (SELECT COUNT(*) FROM lines) AS has_fan_out
