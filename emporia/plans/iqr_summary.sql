-- Reference result of iqr_summary in plain SQL over the raw tables.
WITH valid AS (
  SELECT *, date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delivery_days,
         order_delivered_customer_date <= order_estimated_delivery_date AS on_time
  FROM shop_orders WHERE order_status = 'delivered'
    AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL), vals AS (
  SELECT 'Product price' AS metric, price / 100.0 AS v, price > 0 AS ok FROM order_items
  UNION ALL SELECT 'Freight value', freight_value / 100.0, freight_value >= 0 FROM order_items
  UNION ALL SELECT 'Delivery days', CAST(delivery_days AS DOUBLE), delivery_days >= 0 FROM valid),
q AS (SELECT metric, COUNT(*) FILTER (WHERE ok) AS n, COUNT(*) FILTER (WHERE v IS NULL) AS missing, COUNT(*) FILTER (WHERE v IS NOT NULL AND NOT ok) AS invalid,
  quantile_cont(v, 0.25) FILTER (WHERE ok) AS q1, quantile_cont(v, 0.75) FILTER (WHERE ok) AS q3 FROM vals GROUP BY 1)
SELECT q.metric, n AS valid_observations, missing AS missing_values, invalid AS rule_invalid_values, q1, q3, q3 - q1 AS iqr,
  q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound,
  (SELECT COUNT(*) FROM vals x WHERE x.metric = q.metric AND x.ok AND (x.v < q1 - 1.5 * (q3 - q1) OR x.v > q3 + 1.5 * (q3 - q1))) AS outlier_candidates,
  100.0 * (SELECT COUNT(*) FROM vals x WHERE x.metric = q.metric AND x.ok AND (x.v < q1 - 1.5 * (q3 - q1) OR x.v > q3 + 1.5 * (q3 - q1))) / n AS outlier_rate_pct
FROM q
