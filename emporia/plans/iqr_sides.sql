-- Reference result of iqr_sides in plain SQL over the raw tables.
WITH fi AS (SELECT quantile_cont(price / 100.0, 0.25) FILTER (WHERE price > 0) AS pq1, quantile_cont(price / 100.0, 0.75) FILTER (WHERE price > 0) AS pq3,
  quantile_cont(freight_value / 100.0, 0.25) FILTER (WHERE freight_value >= 0) AS fq1, quantile_cont(freight_value / 100.0, 0.75) FILTER (WHERE freight_value >= 0) AS fq3 FROM order_items),
it AS (SELECT i.*, COALESCE(price > 0 AND (price / 100.0 < pq1 - 1.5 * (pq3 - pq1) OR price / 100.0 > pq3 + 1.5 * (pq3 - pq1)), false) AS price_outlier,
  COALESCE(freight_value >= 0 AND (freight_value / 100.0 < fq1 - 1.5 * (fq3 - fq1) OR freight_value / 100.0 > fq3 + 1.5 * (fq3 - fq1)), false) AS freight_outlier,
  freight_value >= 0 AND freight_value / 100.0 < fq1 - 1.5 * (fq3 - fq1) AS f_low, pq3 + 1.5 * (pq3 - pq1) AS p_hi, fq3 + 1.5 * (fq3 - fq1) AS f_hi
  FROM order_items i, fi), valid AS (
  SELECT *, date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delivery_days,
         order_delivered_customer_date <= order_estimated_delivery_date AS on_time
  FROM shop_orders WHERE order_status = 'delivered'
    AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL), f AS (SELECT quantile_cont(delivery_days, 0.25) FILTER (WHERE delivery_days >= 0) AS q1, quantile_cont(delivery_days, 0.75) FILTER (WHERE delivery_days >= 0) AS q3 FROM valid),
fl AS (SELECT v.*, COALESCE(v.delivery_days >= 0 AND (v.delivery_days < f.q1 - 1.5 * (f.q3 - f.q1) OR v.delivery_days > f.q3 + 1.5 * (f.q3 - f.q1)), false) AS is_iqr_outlier FROM valid v, f)
SELECT 'price_high' AS check_name, COUNT(*) FILTER (WHERE price > 0 AND price / 100.0 > p_hi) AS candidate_count FROM it
UNION ALL SELECT 'freight_low', COUNT(*) FILTER (WHERE f_low) FROM it
UNION ALL SELECT 'freight_high', COUNT(*) FILTER (WHERE freight_value >= 0 AND freight_value / 100.0 > f_hi) FROM it
UNION ALL SELECT 'delivery_high', COUNT(*) FILTER (WHERE is_iqr_outlier AND delivery_days > (SELECT q3 + 1.5 * (q3 - q1) FROM f)) FROM fl
