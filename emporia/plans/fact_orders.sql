-- Reference result of fact_orders in plain SQL over the raw tables.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, CAST(order_purchase_timestamp AS DATE) AS order_purchase_date,
  CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month,
  CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days,
  CASE WHEN order_delivered_customer_date IS NOT NULL THEN order_delivered_customer_date <= order_estimated_delivery_date END AS is_on_time FROM shop_orders
