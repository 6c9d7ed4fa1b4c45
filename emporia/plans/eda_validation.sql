-- Reference result of eda_validation in plain SQL over the raw tables.
WITH cats AS (
  SELECT p.product_id, COALESCE(t.product_category_name_english, p.product_category_name, 'Unknown') AS category_name
  FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name), frame AS (
  SELECT i.order_id, i.order_item_id, c.customer_unique_id, o.order_purchase_timestamp, c.customer_state, i.product_id, k.category_name,
         i.price AS cents, i.freight_value AS fcents
  FROM order_items i JOIN (SELECT * FROM shop_orders WHERE order_status = 'delivered') o ON o.order_id = i.order_id JOIN shop_customers c ON c.customer_id = o.customer_id
  LEFT JOIN cats k ON k.product_id = i.product_id)
SELECT COUNT(*) AS row_count, COUNT(DISTINCT order_id) AS distinct_orders, COUNT(DISTINCT customer_unique_id) AS distinct_customers,
  COUNT(DISTINCT product_id) AS distinct_products, CAST(CAST(COALESCE(SUM(cents), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS total_revenue,
  COUNT(*) FILTER (WHERE category_name IS NULL) AS null_category_rows, COUNT(*) FILTER (WHERE customer_state IS NULL) AS null_state_rows FROM frame
