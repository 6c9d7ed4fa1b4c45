-- Reference result of cohort_counts in plain SQL over the raw tables.
WITH co AS (SELECT o.order_id, c.customer_unique_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month
  FROM (SELECT * FROM shop_orders WHERE order_status = 'delivered') o JOIN shop_customers c ON c.customer_id = o.customer_id),
ca AS (SELECT co.*, MIN(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month FROM co),
ci AS (SELECT *, CAST(12 * (year(order_month) - year(cohort_month)) + month(order_month) - month(cohort_month) AS INTEGER) AS cohort_index FROM ca),
b AS (SELECT MAX(cohort_index) AS m, MAX(order_month) AS last_month FROM ci),
kept AS (SELECT DISTINCT cohort_month FROM ci WHERE cohort_month >= DATE '2017-01-01'),
grid AS (SELECT k.cohort_month, CAST(g.i AS INTEGER) AS cohort_index,
   12 * (year(b.last_month) - year(k.cohort_month)) + month(b.last_month) - month(k.cohort_month) AS span
  FROM kept k, b, range(0, b.m + 1) g(i)),
act AS (SELECT cohort_month, cohort_index, COUNT(DISTINCT customer_unique_id) AS a FROM ci GROUP BY 1, 2),
cells AS (SELECT g.cohort_month, g.cohort_index, COALESCE(a.a, 0) AS active, g.span,
  (SELECT a2.a FROM act a2 WHERE a2.cohort_month = g.cohort_month AND a2.cohort_index = 0) AS size
  FROM grid g LEFT JOIN act a ON a.cohort_month = g.cohort_month AND a.cohort_index = g.cohort_index) SELECT cohort_month, cohort_index, active AS active_customers, size AS cohort_size FROM cells
