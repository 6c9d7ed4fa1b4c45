-- Reference result of late_by_outlier_group in plain SQL over the raw tables.
WITH valid AS (
  SELECT *, date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delivery_days,
         order_delivered_customer_date <= order_estimated_delivery_date AS on_time
  FROM shop_orders WHERE order_status = 'delivered'
    AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL), f AS (SELECT quantile_cont(delivery_days, 0.25) FILTER (WHERE delivery_days >= 0) AS q1, quantile_cont(delivery_days, 0.75) FILTER (WHERE delivery_days >= 0) AS q3 FROM valid),
fl AS (SELECT v.*, COALESCE(v.delivery_days >= 0 AND (v.delivery_days < f.q1 - 1.5 * (f.q3 - f.q1) OR v.delivery_days > f.q3 + 1.5 * (f.q3 - f.q1)), false) AS is_iqr_outlier FROM valid v, f), g AS (SELECT * FROM fl WHERE order_estimated_delivery_date IS NOT NULL)
SELECT is_iqr_outlier, COUNT(DISTINCT order_id) AS orders,
  COUNT(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)) AS late_orders,
  100.0 * COUNT(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)) / COUNT(DISTINCT order_id) AS late_rate_pct,
  AVG(delivery_days) AS mean_delivery_days, quantile_cont(delivery_days, 0.5) AS median_delivery_days FROM g GROUP BY 1
