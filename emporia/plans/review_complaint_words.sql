WITH words AS (
  SELECT DISTINCT order_id, review_score <= 3 AS poor,
    unnest(regexp_extract_all(lower(concat_ws(' ', review_comment_title, review_comment_message)), '[\p{L}\p{M}]+')) AS word
  FROM reviews WHERE review_score BETWEEN 1 AND 5),
late AS (
  SELECT order_id FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date > order_estimated_delivery_date),
total AS (
  SELECT count(DISTINCT order_id) FILTER (poor) AS p, count(DISTINCT order_id) FILTER (NOT poor) AS g FROM words),
counts AS (
  SELECT word, count(*) FILTER (poor) AS poor_orders, count(*) FILTER (NOT poor) AS good_orders,
    count(*) FILTER (poor AND order_id IN (SELECT order_id FROM late)) AS late_poor_orders
  FROM words GROUP BY word)
SELECT word, poor_orders, good_orders, late_poor_orders,
  round(ln((poor_orders + 0.5::DOUBLE) / (p - poor_orders + 0.5::DOUBLE)) - ln((good_orders + 0.5::DOUBLE) / (g - good_orders + 0.5::DOUBLE)), 4)::DECIMAL(10, 4) AS complaint_score
FROM counts, total
