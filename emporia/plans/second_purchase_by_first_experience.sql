WITH ranked AS (
  SELECT o.*, c.customer_unique_id AS person,
    row_number() OVER w AS place, lead(o.order_purchase_timestamp) OVER w AS next_purchase
  FROM shop_orders o JOIN shop_customers c USING (customer_id) WHERE o.order_status = 'delivered'
  WINDOW w AS (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id)),
chosen AS (
  SELECT order_id, review_score FROM reviews
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC, review_id DESC, review_score DESC) = 1),
firsts AS (
  SELECT CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 'On Time' ELSE 'Late' END AS delivery_status,
    CASE WHEN review_score >= 4 THEN 'Positive' WHEN review_score IS NOT NULL THEN 'Other' ELSE 'None' END AS review_group,
    date_diff('day', order_purchase_timestamp::DATE, next_purchase::DATE) AS days
  FROM ranked LEFT JOIN chosen USING (order_id) WHERE place = 1 AND order_delivered_customer_date IS NOT NULL)
SELECT delivery_status, review_group, count(*) AS customers, count(days) AS repeat_customers,
  (((20000 * count(days) + count(*)) // (2 * count(*))) * 0.01)::DECIMAL(10, 2) AS repeat_rate_pct,
  (((200 * sum(days) + count(days)) // (2 * nullif(count(days), 0))) * 0.01)::DECIMAL(10, 2) AS avg_days_to_second
FROM firsts GROUP BY 1, 2
