-- Reference result of ops_late_severity in plain SQL over the raw tables.
WITH valid AS (
  SELECT *, date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delivery_days,
         order_delivered_customer_date <= order_estimated_delivery_date AS on_time
  FROM shop_orders WHERE order_status = 'delivered'
    AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL), l AS (SELECT date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS d FROM valid WHERE NOT on_time)
SELECT COUNT(*) AS late_orders, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(SIGN(SUM(d)) * ((200 * ABS(SUM(d)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_late_days, CAST(MAX(d) AS INTEGER) AS max_late_days FROM l
