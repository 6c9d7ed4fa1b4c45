-- Reference result of eda_customer_types in plain SQL over the raw tables.
WITH cats AS (
  SELECT p.product_id, COALESCE(t.product_category_name_english, p.product_category_name, 'Unknown') AS category_name
  FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name), frame AS (
  SELECT i.order_id, i.order_item_id, c.customer_unique_id, o.order_purchase_timestamp, c.customer_state, i.product_id, k.category_name,
         i.price AS cents, i.freight_value AS fcents
  FROM order_items i JOIN (SELECT * FROM shop_orders WHERE order_status = 'delivered') o ON o.order_id = i.order_id JOIN shop_customers c ON c.customer_id = o.customer_id
  LEFT JOIN cats k ON k.product_id = i.product_id), p AS (SELECT customer_unique_id, COUNT(DISTINCT order_id) AS n, SUM(cents) AS c FROM frame GROUP BY 1),
t AS (SELECT CASE WHEN n = 1 THEN 'One-Time' ELSE 'Repeat' END AS customer_type, COUNT(*) AS customers, SUM(c) AS c FROM p GROUP BY 1)
SELECT customer_type, customers, c / 100.0 AS revenue, 100.0 * customers / SUM(customers) OVER () AS customer_share_pct,
  100.0 * c / SUM(c) OVER () AS revenue_share_pct FROM t
