-- Reference result of sales_best_month in plain SQL over the raw tables.
WITH order_sales AS (
  SELECT o.order_id, o.customer_id, o.order_purchase_timestamp,
         CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month,
         SUM(i.price) AS cents, COUNT(*) AS n_items
  FROM (SELECT * FROM shop_orders WHERE order_status = 'delivered') o JOIN order_items i ON i.order_id = o.order_id
  GROUP BY ALL), monthly AS (SELECT order_month, SUM(cents) AS cents FROM order_sales  GROUP BY 1)
SELECT order_month, CAST(CAST(cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS revenue FROM monthly ORDER BY cents DESC, order_month ASC LIMIT 1
