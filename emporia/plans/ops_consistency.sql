-- Reference result of ops_consistency in plain SQL over the raw tables.
WITH valid AS (
  SELECT *, date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delivery_days,
         order_delivered_customer_date <= order_estimated_delivery_date AS on_time
  FROM shop_orders WHERE order_status = 'delivered'
    AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL)
SELECT COUNT(*) AS valid_delivered_orders, COUNT(*) FILTER (WHERE on_time) AS on_time_orders, COUNT(*) FILTER (WHERE NOT on_time) AS late_orders,
       COUNT(*) - COUNT(*) FILTER (WHERE on_time) - COUNT(*) FILTER (WHERE NOT on_time) AS difference FROM valid
