-- Reference result of dq_products_missing_meta in plain SQL over the raw tables.
SELECT * FROM products WHERE product_category_name IS NULL OR product_name_lenght IS NULL OR product_description_lenght IS NULL
  OR product_photos_qty IS NULL OR product_weight_g IS NULL ORDER BY product_id LIMIT 100
