-- Reference result of ops_review_by_status in plain SQL over the raw tables.
WITH valid AS (
  SELECT *, date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delivery_days,
         order_delivered_customer_date <= order_estimated_delivery_date AS on_time
  FROM shop_orders WHERE order_status = 'delivered'
    AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL), latest AS (
  SELECT order_id, review_id, review_score, review_creation_date, review_answer_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST,
           review_creation_date DESC NULLS LAST, review_id DESC NULLS LAST, review_score DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1)
SELECT CASE WHEN on_time THEN 'On Time' ELSE 'Late' END AS delivery_status, COUNT(*) AS reviewed_orders,
       CASE WHEN COUNT(*) > 0 THEN CAST(CAST(SIGN(SUM(l.review_score)) * ((200 * ABS(SUM(l.review_score)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_review_score, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) FILTER (WHERE l.review_score >= 4)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS positive_review_rate_pct
FROM valid v JOIN latest l ON l.order_id = v.order_id GROUP BY 1
