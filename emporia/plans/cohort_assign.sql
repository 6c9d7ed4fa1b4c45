-- Reference result of cohort_assign in plain SQL over the raw tables.
WITH co AS (SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month
  FROM (SELECT * FROM shop_orders WHERE order_status = 'delivered') o JOIN shop_customers c ON c.customer_id = o.customer_id),
ca AS (SELECT co.*, MIN(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month FROM co)
SELECT *, CAST(12 * (year(order_month) - year(cohort_month)) + month(order_month) - month(cohort_month) AS INTEGER) AS cohort_index FROM ca
