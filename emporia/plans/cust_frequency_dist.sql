-- Reference result of cust_frequency_dist in plain SQL over the raw tables.
WITH person_orders AS (
  SELECT c.customer_unique_id, COUNT(DISTINCT o.order_id) AS n
  FROM (SELECT * FROM shop_orders WHERE order_status = 'delivered') o JOIN shop_customers c ON c.customer_id = o.customer_id GROUP BY 1) SELECT n AS total_orders, COUNT(*) AS customer_count FROM person_orders GROUP BY 1
