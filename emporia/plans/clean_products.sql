-- Reference result of clean_products in plain SQL over the raw tables.
SELECT p.product_id, COALESCE(t.product_category_name_english, p.product_category_name, 'Unknown') AS category_name,
  p.product_category_name AS original_category_name, p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
  p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
