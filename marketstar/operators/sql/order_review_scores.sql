-- Mean non-null review score per order.
SELECT order_id, CAST(AVG(review_score) AS DOUBLE) AS avg_review_score FROM order_reviews GROUP BY order_id
