-- Per route from seller state to customer state: handling and transit days, late orders and late handovers.
WITH lines AS (
    SELECT s.seller_state, c.customer_state, o.*, i.shipping_limit_date
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN sellers s ON s.seller_id = i.seller_id
    LEFT JOIN customers c ON c.customer_id = o.customer_id
),
per_order AS (
    SELECT seller_state, customer_state, order_id,
           ANY_VALUE(date_diff('microsecond', order_purchase_timestamp, order_delivered_carrier_date)) / 86400e6 AS handling,
           ANY_VALUE(date_diff('microsecond', order_delivered_carrier_date, order_delivered_customer_date)) / 86400e6 AS transit,
           BOOL_OR(COALESCE(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) >= 86400e6, FALSE)) AS late,
           BOOL_OR(COALESCE(shipping_limit_date < order_delivered_carrier_date, FALSE)) AS handed_over_late
    FROM lines GROUP BY ALL
)
SELECT seller_state, customer_state, COUNT(*) AS total_orders, AVG(handling) AS avg_handling_days,
       AVG(transit) AS avg_transit_days, COUNT(*) FILTER (late) AS late_orders,
       COUNT(*) FILTER (late AND handed_over_late) AS late_handover_orders
FROM per_order GROUP BY seller_state, customer_state
