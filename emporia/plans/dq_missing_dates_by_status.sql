-- Reference result of dq_missing_dates_by_status in plain SQL over the raw tables.
SELECT order_status, COUNT(*) AS orders, COUNT(*) FILTER (WHERE order_approved_at IS NULL) AS orders_without_approval_date,
  COUNT(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS orders_without_carrier_date,
  COUNT(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS orders_without_delivery_date FROM shop_orders GROUP BY 1
