-- Reference result of eda_monthly_stable in plain SQL over the raw tables.
WITH cats AS (
  SELECT p.product_id, COALESCE(t.product_category_name_english, p.product_category_name, 'Unknown') AS category_name
  FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name), frame AS (
  SELECT i.order_id, i.order_item_id, c.customer_unique_id, o.order_purchase_timestamp, c.customer_state, i.product_id, k.category_name,
         i.price AS cents, i.freight_value AS fcents
  FROM order_items i JOIN (SELECT * FROM shop_orders WHERE order_status = 'delivered') o ON o.order_id = i.order_id JOIN shop_customers c ON c.customer_id = o.customer_id
  LEFT JOIN cats k ON k.product_id = i.product_id), m AS (SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month, SUM(cents) / 100.0 AS revenue,
  COUNT(DISTINCT order_id) AS orders, SUM(cents) / 100.0 / COUNT(DISTINCT order_id) AS aov FROM frame GROUP BY 1) SELECT * FROM m WHERE order_month >= DATE '2017-01-01'
