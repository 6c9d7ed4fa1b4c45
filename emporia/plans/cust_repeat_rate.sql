-- Reference result of cust_repeat_rate in plain SQL over the raw tables.
WITH person_orders AS (
  SELECT c.customer_unique_id, COUNT(DISTINCT o.order_id) AS n
  FROM (SELECT * FROM shop_orders WHERE order_status = 'delivered') o JOIN shop_customers c ON c.customer_id = o.customer_id GROUP BY 1), k AS (SELECT COUNT(*) AS t, COUNT(*) FILTER (WHERE n > 1) AS r FROM person_orders)
SELECT t AS total_customers, r AS repeat_customers, CASE WHEN t > 0 THEN CAST(CAST(((20000 * (r) + (t)) // (2 * (t))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS repeat_purchase_rate_pct FROM k
