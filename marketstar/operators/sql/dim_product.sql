-- Products with the English category, falling back to the original name, then 'unknown'.
SELECT p.product_id,
       p.product_category_name,
       COALESCE(t.product_category_name_english, p.product_category_name, 'unknown') AS product_category_name_english,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM products p
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
