-- Reference result of eda_delivery_reviews in plain SQL over the raw tables.
WITH latest AS (
  SELECT order_id, review_id, review_score, review_creation_date, review_answer_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST,
           review_creation_date DESC NULLS LAST, review_id DESC NULLS LAST, review_score DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1), f AS (
  SELECT o.*, l.review_score FROM shop_orders o LEFT JOIN latest l ON l.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL)
SELECT CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 'On Time' ELSE 'Late' END AS delivery_status,
  COUNT(*) AS reviewed_orders, AVG(review_score) AS avg_review_score, 100.0 * COUNT(*) FILTER (WHERE review_score >= 4) / COUNT(*) AS positive_review_rate_pct
FROM f WHERE review_score IS NOT NULL GROUP BY 1
