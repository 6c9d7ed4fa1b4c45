WITH orders AS (
  SELECT o.order_id, c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp)::DATE AS month
  FROM shop_orders o JOIN shop_customers c USING (customer_id) WHERE o.order_status = 'delivered'),
cohorts AS (SELECT person, min(month) AS cohort_month FROM orders GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts WHERE cohort_month >= DATE '2017-01-01' GROUP BY 1),
grid AS (
  SELECT cohort_month, cohort_size, unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM orders)) + 1))::INT AS months_since_first FROM sizes),
sales AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since_first, sum(i.price) AS cents
  FROM orders JOIN cohorts USING (person) JOIN order_items i USING (order_id) GROUP BY 1, 2),
running AS (
  SELECT g.*, coalesce(s.cents, 0) AS cents, sum(coalesce(s.cents, 0)) OVER (PARTITION BY cohort_month ORDER BY months_since_first) AS total
  FROM grid g LEFT JOIN sales s USING (cohort_month, months_since_first))
SELECT cohort_month, months_since_first, cohort_size, (cents * 0.01)::DECIMAL(18, 2) AS revenue, (total * 0.01)::DECIMAL(18, 2) AS cumulative_revenue,
  (((2 * total + cohort_size) // (2 * cohort_size)) * 0.01)::DECIMAL(18, 2) AS lifetime_value
FROM running
