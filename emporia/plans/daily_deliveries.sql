-- Reference result of daily_deliveries in plain SQL over the raw tables.
WITH valid AS (
  SELECT *, date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delivery_days,
         order_delivered_customer_date <= order_estimated_delivery_date AS on_time
  FROM shop_orders WHERE order_status = 'delivered'
    AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL)
SELECT CAST(order_delivered_customer_date AS DATE) AS delivered_date, COUNT(*) AS delivered_orders,
  COUNT(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)) AS late_orders,
  AVG(delivery_days) AS avg_delivery_days,
  AVG(date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE))) AS avg_days_vs_estimated
FROM valid WHERE order_estimated_delivery_date IS NOT NULL GROUP BY 1
