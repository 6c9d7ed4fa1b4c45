-- Reference result of prod_top20_share in plain SQL over the raw tables.
WITH cats AS (
  SELECT p.product_id, COALESCE(t.product_category_name_english, p.product_category_name, 'Unknown') AS category_name
  FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name), ditems AS (
  SELECT i.*, k.category_name FROM order_items i
  JOIN (SELECT * FROM shop_orders WHERE order_status = 'delivered') o ON o.order_id = i.order_id
  LEFT JOIN cats k ON k.product_id = i.product_id), r AS (SELECT product_id, SUM(price) AS cents FROM ditems GROUP BY 1),
top AS (SELECT SUM(cents) AS c FROM (SELECT cents FROM r ORDER BY cents DESC, product_id LIMIT 20)), tot AS (SELECT SUM(cents) AS c FROM r)
SELECT CAST(CAST(COALESCE(top.c, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS top_20_product_revenue, CAST(CAST(COALESCE(tot.c, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS total_revenue, CASE WHEN tot.c > 0 THEN CAST(CAST(((20000 * (top.c) + (tot.c)) // (2 * (tot.c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS top_20_revenue_share_pct FROM top, tot
