-- Reference result of ops_on_time in plain SQL over the raw tables.
WITH valid AS (
  SELECT *, date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delivery_days,
         order_delivered_customer_date <= order_estimated_delivery_date AS on_time
  FROM shop_orders WHERE order_status = 'delivered'
    AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL), g AS (SELECT CASE WHEN on_time THEN 'On Time' ELSE 'Late' END AS delivery_status, COUNT(*) AS n FROM valid GROUP BY 1)
SELECT delivery_status, n AS total_orders, CASE WHEN SUM(n) OVER () > 0 THEN CAST(CAST(((20000 * (n) + (SUM(n) OVER ())) // (2 * (SUM(n) OVER ()))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS order_share_pct FROM g
