-- Reference result of ops_by_state in plain SQL over the raw tables.
WITH valid AS (
  SELECT *, date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delivery_days,
         order_delivered_customer_date <= order_estimated_delivery_date AS on_time
  FROM shop_orders WHERE order_status = 'delivered'
    AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL)
SELECT c.customer_state, COUNT(*) AS valid_delivered_orders, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(SIGN(SUM(delivery_days)) * ((200 * ABS(SUM(delivery_days)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_delivery_days,
       COUNT(*) FILTER (WHERE NOT on_time) AS late_orders, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) FILTER (WHERE on_time)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS on_time_rate_pct
FROM valid v JOIN shop_customers c ON c.customer_id = v.customer_id GROUP BY 1
