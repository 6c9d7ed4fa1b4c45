-- Reference result of eda_categories in plain SQL over the raw tables.
WITH cats AS (
  SELECT p.product_id, COALESCE(t.product_category_name_english, p.product_category_name, 'Unknown') AS category_name
  FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name)
SELECT k.category_name, COUNT(*) AS units_sold, COUNT(DISTINCT i.order_id) AS orders, SUM(i.price) / 100.0 AS revenue, SUM(i.price) / 100.0 / COUNT(*) AS avg_item_price
FROM order_items i JOIN (SELECT * FROM shop_orders WHERE order_status = 'delivered') o ON o.order_id = i.order_id JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN cats k ON k.product_id = i.product_id WHERE k.category_name IS NOT NULL GROUP BY 1
