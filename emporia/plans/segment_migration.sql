WITH sales AS (
  SELECT customer_unique_id AS person, order_id, order_purchase_timestamp AS moment, price
  FROM shop_orders JOIN shop_customers USING (customer_id) JOIN order_items USING (order_id) WHERE order_status = 'delivered'),
days AS (
  SELECT unnest(generate_series(TIMESTAMP '2017-01-01', (SELECT max(moment) FROM sales), INTERVAL 3 MONTH)) AS day),
persons AS (
  SELECT day, person, count(DISTINCT order_id) AS f, sum(price) AS cents, date_diff('day', max(moment)::DATE, day::DATE) AS recency,
    count(*) FILTER (moment >= day - INTERVAL 3 MONTH) > 0 AS bought, coalesce(sum(price) FILTER (moment >= day - INTERVAL 3 MONTH), 0) AS new_cents
  FROM days JOIN sales ON moment < day GROUP BY day, person),
scored AS (
  SELECT *, ntile(5) OVER (PARTITION BY day ORDER BY recency DESC, person) AS r, ntile(5) OVER (PARTITION BY day ORDER BY cents, person) AS m,
    CASE WHEN f >= 6 THEN 5 WHEN f >= 4 THEN 4 ELSE f END AS fs
  FROM persons),
segments AS (
  SELECT *, CASE
    WHEN r >= 4 AND fs >= 4 AND m >= 4 THEN 'Champions'
    WHEN r >= 3 AND fs >= 4 THEN 'Loyal Customers'
    WHEN r >= 4 AND fs IN (2, 3) THEN 'Potential Loyalists'
    WHEN r = 5 AND fs = 1 THEN 'Recent Customers'
    WHEN r <= 2 AND fs >= 2 THEN 'At Risk'
    WHEN fs = 1 AND m = 5 THEN 'High-Value One-Time'
    WHEN r <= 2 AND fs = 1 THEN 'Inactive One-Time'
    ELSE 'Needs Attention' END AS segment
  FROM scored)
SELECT a.day::DATE AS analysis_date, coalesce(b.segment, 'New') AS previous_segment, a.segment, count(*) AS customers,
  count(*) FILTER (a.bought) AS buyers, (sum(a.new_cents) * 0.01)::DECIMAL(18, 2) AS revenue
FROM segments a LEFT JOIN segments b ON b.person = a.person AND b.day = a.day - INTERVAL 3 MONTH
WHERE a.day >= DATE '2017-04-01'
GROUP BY 1, 2, 3
