-- Reference result of dq_blank_translation in plain SQL over the raw tables.
SELECT * FROM category_translation WHERE product_category_name IS NULL OR trim(product_category_name) = ''
  OR product_category_name_english IS NULL OR trim(product_category_name_english) = ''
