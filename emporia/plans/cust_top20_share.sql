-- Reference result of cust_top20_share in plain SQL over the raw tables.
WITH order_sales AS (
  SELECT o.order_id, o.customer_id, o.order_purchase_timestamp,
         CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month,
         SUM(i.price) AS cents, COUNT(*) AS n_items
  FROM (SELECT * FROM shop_orders WHERE order_status = 'delivered') o JOIN order_items i ON i.order_id = o.order_id
  GROUP BY ALL), person_sales AS (
  SELECT s.*, c.customer_unique_id, c.customer_state, c.customer_city
  FROM order_sales s JOIN shop_customers c ON c.customer_id = s.customer_id), r AS (SELECT customer_unique_id, SUM(cents) AS cents FROM person_sales GROUP BY 1),
top AS (SELECT SUM(cents) AS c FROM (SELECT cents FROM r ORDER BY cents DESC, customer_unique_id LIMIT 20)), tot AS (SELECT SUM(cents) AS c FROM r)
SELECT CAST(CAST(COALESCE(top.c, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS top_20_customer_revenue, CAST(CAST(COALESCE(tot.c, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS total_revenue, CASE WHEN tot.c > 0 THEN CAST(CAST(((20000 * (top.c) + (tot.c)) // (2 * (tot.c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS top_20_revenue_share_pct FROM top, tot
