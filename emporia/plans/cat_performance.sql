-- Reference result of cat_performance in plain SQL over the raw tables.
WITH cats AS (
  SELECT p.product_id, COALESCE(t.product_category_name_english, p.product_category_name, 'Unknown') AS category_name
  FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name), ditems AS (
  SELECT i.*, k.category_name FROM order_items i
  JOIN (SELECT * FROM shop_orders WHERE order_status = 'delivered') o ON o.order_id = i.order_id
  LEFT JOIN cats k ON k.product_id = i.product_id)
SELECT category_name, COUNT(DISTINCT product_id) AS products_sold, COUNT(*) AS units_sold, COUNT(DISTINCT order_id) AS total_orders,
       CAST(CAST(SUM(price) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS revenue, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((2 * (SUM(price)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS average_item_price, CASE WHEN COUNT(DISTINCT order_id) > 0 THEN CAST(CAST(((2 * (SUM(price)) + (COUNT(DISTINCT order_id))) // (2 * (COUNT(DISTINCT order_id)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS revenue_per_order
FROM ditems GROUP BY category_name
