-- Reference result of dashboard_delivery in plain SQL over the raw tables.
WITH valid AS (
  SELECT *, date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delivery_days,
         order_delivered_customer_date <= order_estimated_delivery_date AS on_time
  FROM shop_orders WHERE order_status = 'delivered'
    AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL), latest AS (
  SELECT order_id, review_id, review_score, review_creation_date, review_answer_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST,
           review_creation_date DESC NULLS LAST, review_id DESC NULLS LAST, review_score DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1), v AS (SELECT v.*, l.review_score FROM valid v JOIN shop_customers c ON c.customer_id = v.customer_id LEFT JOIN latest l ON l.order_id = v.order_id)
SELECT COUNT(*) AS valid_delivered_orders, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) FILTER (WHERE on_time)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS on_time_rate_pct,
  CASE WHEN COUNT(*) > 0 THEN CAST(CAST(SIGN(SUM(delivery_days)) * ((200 * ABS(SUM(delivery_days)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_delivery_days, CASE WHEN COUNT(review_score) > 0 THEN CAST(CAST(SIGN(SUM(review_score)) * ((200 * ABS(SUM(review_score)) + (COUNT(review_score))) // (2 * (COUNT(review_score)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_review_score FROM v
