-- Reference result of sales_aov in plain SQL over the raw tables.
WITH order_sales AS (
  SELECT o.order_id, o.customer_id, o.order_purchase_timestamp,
         CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month,
         SUM(i.price) AS cents, COUNT(*) AS n_items
  FROM (SELECT * FROM shop_orders WHERE order_status = 'delivered') o JOIN order_items i ON i.order_id = o.order_id
  GROUP BY ALL) SELECT CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((2 * (SUM(cents)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS average_order_value FROM order_sales
