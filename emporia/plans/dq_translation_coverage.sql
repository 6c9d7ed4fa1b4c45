-- Reference result of dq_translation_coverage in plain SQL over the raw tables.
WITH u AS (SELECT DISTINCT product_category_name FROM products p WHERE product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_translation t WHERE t.product_category_name = p.product_category_name)),
pr AS (SELECT p.product_id, p.product_category_name FROM products p JOIN u USING (product_category_name))
SELECT u.product_category_name, (SELECT COUNT(DISTINCT product_id) FROM pr WHERE pr.product_category_name = u.product_category_name) AS product_count,
  (SELECT COUNT(DISTINCT i.order_id) FROM order_items i JOIN pr ON pr.product_id = i.product_id WHERE pr.product_category_name = u.product_category_name) AS order_count
FROM u
