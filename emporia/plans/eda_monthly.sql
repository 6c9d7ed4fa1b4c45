-- Reference result of eda_monthly in plain SQL over the raw tables.
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month, SUM(i.price) / 100.0 AS revenue, COUNT(DISTINCT i.order_id) AS orders,
  SUM(i.price) / 100.0 / COUNT(DISTINCT i.order_id) AS aov
FROM order_items i JOIN (SELECT * FROM shop_orders WHERE order_status = 'delivered') o ON o.order_id = i.order_id JOIN shop_customers c ON c.customer_id = o.customer_id GROUP BY 1
