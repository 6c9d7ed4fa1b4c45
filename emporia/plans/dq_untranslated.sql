-- Reference result of dq_untranslated in plain SQL over the raw tables.
SELECT DISTINCT product_category_name FROM products p WHERE product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_translation t WHERE t.product_category_name = p.product_category_name)
