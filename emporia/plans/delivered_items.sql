-- Reference result of delivered_items in plain SQL over the raw tables.
WITH cats AS (
  SELECT p.product_id, COALESCE(t.product_category_name_english, p.product_category_name, 'Unknown') AS category_name
  FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name)
SELECT i.order_id, i.order_item_id, i.product_id, c.customer_unique_id, c.customer_state, o.order_purchase_timestamp,
  CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month, k.category_name,
  CAST(CAST(i.price AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS price, CAST(CAST(i.freight_value AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS freight_value
FROM order_items i JOIN (SELECT * FROM shop_orders WHERE order_status = 'delivered') o ON o.order_id = i.order_id
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id LEFT JOIN cats k ON k.product_id = i.product_id
