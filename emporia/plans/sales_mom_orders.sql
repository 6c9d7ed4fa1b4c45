-- Reference result of sales_mom_orders in plain SQL over the raw tables.
WITH m AS (SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month, COUNT(*) AS n
  FROM shop_orders WHERE order_status = 'delivered' AND order_purchase_timestamp >= TIMESTAMP '2017-01-01' GROUP BY 1),
lagged AS (SELECT order_month, n, lag(n) OVER (ORDER BY order_month) AS prev, lag(order_month) OVER (ORDER BY order_month) AS prev_month FROM m)
SELECT order_month, n AS total_orders, prev AS previous_month_orders,
       CASE WHEN date_diff('month', prev_month, order_month) = 1 THEN CASE WHEN prev > 0 THEN CAST(CAST(SIGN(n - prev) * ((20000 * ABS(n - prev) + (prev)) // (2 * (prev))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END END AS mom_order_growth_pct
FROM lagged
