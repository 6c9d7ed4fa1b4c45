-- Reference result of outliers_by_delivery_date in plain SQL over the raw tables.
WITH valid AS (
  SELECT *, date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delivery_days,
         order_delivered_customer_date <= order_estimated_delivery_date AS on_time
  FROM shop_orders WHERE order_status = 'delivered'
    AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL), f AS (SELECT quantile_cont(delivery_days, 0.25) FILTER (WHERE delivery_days >= 0) AS q1, quantile_cont(delivery_days, 0.75) FILTER (WHERE delivery_days >= 0) AS q3 FROM valid),
fl AS (SELECT v.*, COALESCE(v.delivery_days >= 0 AND (v.delivery_days < f.q1 - 1.5 * (f.q3 - f.q1) OR v.delivery_days > f.q3 + 1.5 * (f.q3 - f.q1)), false) AS is_iqr_outlier FROM valid v, f)
SELECT CAST(order_delivered_customer_date AS DATE) AS delivered_date, COUNT(DISTINCT order_id) AS outlier_orders, CAST(MIN(delivery_days) AS INTEGER) AS min_delivery_days,
  CAST(MAX(delivery_days) AS INTEGER) AS max_delivery_days, AVG(delivery_days) AS avg_delivery_days FROM fl WHERE is_iqr_outlier GROUP BY 1
