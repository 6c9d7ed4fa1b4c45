-- Reference result of dq_product_null_pattern in plain SQL over the raw tables.
SELECT COUNT(*) FILTER (WHERE product_category_name IS NULL AND product_name_lenght IS NULL AND product_description_lenght IS NULL AND product_photos_qty IS NULL) AS products_missing_all_metadata,
  COUNT(*) FILTER (WHERE product_weight_g IS NULL OR product_length_cm IS NULL OR product_height_cm IS NULL OR product_width_cm IS NULL) AS products_missing_dimensions FROM products
