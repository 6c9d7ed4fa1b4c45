-- Reference result of dashboard_top10_categories in plain SQL over the raw tables.
WITH cats AS (
  SELECT p.product_id, COALESCE(t.product_category_name_english, p.product_category_name, 'Unknown') AS category_name
  FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name)
SELECT k.category_name, CAST(CAST(SUM(i.price) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS revenue, COUNT(*) AS units_sold
FROM order_items i JOIN (SELECT * FROM shop_orders WHERE order_status = 'delivered') o ON o.order_id = i.order_id JOIN shop_customers c ON c.customer_id = o.customer_id LEFT JOIN cats k ON k.product_id = i.product_id
GROUP BY 1 ORDER BY SUM(i.price) DESC, k.category_name ASC NULLS LAST LIMIT 10
