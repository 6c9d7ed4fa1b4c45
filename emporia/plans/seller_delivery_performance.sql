-- Reference result of seller_delivery_performance in plain SQL over the raw tables.
WITH l AS (
  SELECT i.seller_id, i.order_id, i.shipping_limit_date AS lim, o.order_delivered_carrier_date AS car,
         o.order_delivered_customer_date AS del, o.order_estimated_delivery_date AS est
  FROM order_items i JOIN shop_orders o USING (order_id) WHERE o.order_status = 'delivered'),
a AS (SELECT seller_id, COUNT(*) AS items, COUNT(DISTINCT order_id) AS orders, COUNT(car) AS h,
             SUM(date_diff('day', CAST(lim AS DATE), CAST(car AS DATE))) AS s, COUNT(*) FILTER (car > lim) AS lh FROM l GROUP BY 1),
b AS (SELECT seller_id, COUNT(*) AS n, COUNT(*) FILTER (del > est) AS late
      FROM (SELECT DISTINCT seller_id, order_id, del, est FROM l WHERE del IS NOT NULL) GROUP BY 1)
SELECT a.seller_id, items AS delivered_items, orders AS delivered_orders,
       CASE WHEN h > 0 THEN CAST(sign(s) * ((200 * abs(s) + h) // (2 * h)) * 0.01 AS DECIMAL(10,2)) END AS avg_handover_delay_days,
       CASE WHEN h > 0 THEN CAST(((20000 * lh + h) // (2 * h)) * 0.01 AS DECIMAL(10,2)) END AS late_handover_pct,
       CASE WHEN n > 0 THEN CAST(((20000 * late + n) // (2 * n)) * 0.01 AS DECIMAL(10,2)) END AS late_delivery_pct
FROM a LEFT JOIN b USING (seller_id)
