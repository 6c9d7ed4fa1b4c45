-- Reference result of delivery_sensitivity in plain SQL over the raw tables.
WITH valid AS (
  SELECT *, date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delivery_days,
         order_delivered_customer_date <= order_estimated_delivery_date AS on_time
  FROM shop_orders WHERE order_status = 'delivered'
    AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL), f AS (SELECT quantile_cont(delivery_days, 0.25) FILTER (WHERE delivery_days >= 0) AS q1, quantile_cont(delivery_days, 0.75) FILTER (WHERE delivery_days >= 0) AS q3 FROM valid),
fl AS (SELECT v.*, COALESCE(v.delivery_days >= 0 AND (v.delivery_days < f.q1 - 1.5 * (f.q3 - f.q1) OR v.delivery_days > f.q3 + 1.5 * (f.q3 - f.q1)), false) AS is_iqr_outlier FROM valid v, f)
SELECT 'Original data' AS scenario, COUNT(*) AS orders, AVG(delivery_days) AS mean_days, quantile_cont(delivery_days, 0.5) AS median_days,
  quantile_cont(delivery_days, 0.9) AS p90_days, quantile_cont(delivery_days, 0.95) AS p95_days, CAST(MAX(delivery_days) AS INTEGER) AS max_days FROM fl
UNION ALL SELECT 'Excluding IQR candidates', COUNT(*), AVG(delivery_days), quantile_cont(delivery_days, 0.5), quantile_cont(delivery_days, 0.9),
  quantile_cont(delivery_days, 0.95), CAST(MAX(delivery_days) AS INTEGER) FROM fl WHERE NOT is_iqr_outlier
