-- Reference result of sales_mom_revenue in plain SQL over the raw tables.
WITH order_sales AS (
  SELECT o.order_id, o.customer_id, o.order_purchase_timestamp,
         CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month,
         SUM(i.price) AS cents, COUNT(*) AS n_items
  FROM (SELECT * FROM shop_orders WHERE order_status = 'delivered') o JOIN order_items i ON i.order_id = o.order_id
  GROUP BY ALL), monthly AS (SELECT order_month, SUM(cents) AS cents FROM order_sales WHERE order_purchase_timestamp >= TIMESTAMP '2017-01-01' GROUP BY 1), lagged AS (
  SELECT order_month, cents, lag(cents) OVER (ORDER BY order_month) AS prev, lag(order_month) OVER (ORDER BY order_month) AS prev_month FROM monthly)
SELECT order_month, CAST(CAST(cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS revenue, CAST(CAST(prev AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS previous_month_revenue,
       CASE WHEN date_diff('month', prev_month, order_month) = 1 THEN CASE WHEN prev > 0 THEN CAST(CAST(SIGN(cents - prev) * ((20000 * ABS(cents - prev) + (prev)) // (2 * (prev))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END END AS mom_growth_pct
FROM lagged
