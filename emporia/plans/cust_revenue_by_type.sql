-- Reference result of cust_revenue_by_type in plain SQL over the raw tables.
WITH person_orders AS (
  SELECT c.customer_unique_id, COUNT(DISTINCT o.order_id) AS n
  FROM (SELECT * FROM shop_orders WHERE order_status = 'delivered') o JOIN shop_customers c ON c.customer_id = o.customer_id GROUP BY 1), order_sales AS (
  SELECT o.order_id, o.customer_id, o.order_purchase_timestamp,
         CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month,
         SUM(i.price) AS cents, COUNT(*) AS n_items
  FROM (SELECT * FROM shop_orders WHERE order_status = 'delivered') o JOIN order_items i ON i.order_id = o.order_id
  GROUP BY ALL), person_sales AS (
  SELECT s.*, c.customer_unique_id, c.customer_state, c.customer_city
  FROM order_sales s JOIN shop_customers c ON c.customer_id = s.customer_id),
rev AS (SELECT customer_unique_id, SUM(cents) AS cents FROM person_sales GROUP BY 1),
typed AS (SELECT CASE WHEN p.n = 1 THEN 'One-time Customer' ELSE 'Repeat Customer' END AS customer_type, COUNT(*) AS cc, SUM(r.cents) AS cents
  FROM rev r JOIN person_orders p USING (customer_unique_id) GROUP BY 1)
SELECT customer_type, cc AS customer_count, CAST(CAST(cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS revenue, CASE WHEN cc > 0 THEN CAST(CAST(((2 * (cents) + (cc)) // (2 * (cc))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_revenue_per_customer,
       CASE WHEN SUM(cents) OVER () > 0 THEN CAST(CAST(((20000 * (cents) + (SUM(cents) OVER ())) // (2 * (SUM(cents) OVER ()))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS revenue_share_pct FROM typed
