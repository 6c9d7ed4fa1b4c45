-- Reference result of slowest_deliveries in plain SQL over the raw tables.
WITH valid AS (
  SELECT *, date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delivery_days,
         order_delivered_customer_date <= order_estimated_delivery_date AS on_time
  FROM shop_orders WHERE order_status = 'delivered'
    AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL), d AS (SELECT *, date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS vs_est FROM valid)
SELECT order_id, order_purchase_timestamp, order_estimated_delivery_date, order_delivered_customer_date, CAST(delivery_days AS INTEGER) AS delivery_days,
  CAST(vs_est AS INTEGER) AS days_vs_estimated FROM d WHERE order_estimated_delivery_date IS NOT NULL ORDER BY delivery_days DESC, order_id LIMIT 20
