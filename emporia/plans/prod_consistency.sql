-- Reference result of prod_consistency in plain SQL over the raw tables.
WITH cats AS (
  SELECT p.product_id, COALESCE(t.product_category_name_english, p.product_category_name, 'Unknown') AS category_name
  FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name), ditems AS (
  SELECT i.*, k.category_name FROM order_items i
  JOIN (SELECT * FROM shop_orders WHERE order_status = 'delivered') o ON o.order_id = i.order_id
  LEFT JOIN cats k ON k.product_id = i.product_id), r AS (SELECT product_id, SUM(price) AS cents FROM ditems GROUP BY 1)
SELECT COUNT(*) AS products_sold, CAST(CAST(COALESCE(SUM(cents), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS total_revenue FROM r
