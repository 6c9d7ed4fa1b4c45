WITH l AS (SELECT order_id, min(shipping_limit_date) AS lim FROM order_items GROUP BY 1),
d AS (
  SELECT date_trunc('month', order_delivered_carrier_date)::DATE AS handover_month, customer_state,
    date_diff('day', order_delivered_carrier_date::DATE, order_delivered_customer_date::DATE) AS days,
    order_delivered_customer_date < order_delivered_carrier_date AS before,
    coalesce(order_delivered_carrier_date <= lim, false) AS timely, order_delivered_customer_date > order_estimated_delivery_date AS late
  FROM shop_orders JOIN shop_customers USING (customer_id) LEFT JOIN l USING (order_id)
  WHERE order_status = 'delivered' AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL),
g AS (
  SELECT handover_month, customer_state, count(*) AS n, sum(days) AS s, count(*) FILTER (before) AS b,
    count(*) FILTER (timely) AS t, count(*) FILTER (timely AND late) AS tl FROM d GROUP BY 1, 2)
SELECT handover_month, customer_state, n AS delivered_orders,
  (sign(s) * ((200 * abs(s) + n) // (2 * n)) * 0.01)::DECIMAL(10, 2) AS avg_transit_days, b AS delivered_before_handover,
  t AS timely_handovers, tl AS late_after_timely_handover,
  CASE WHEN t > 0 THEN (((20000 * tl + t) // (2 * t)) * 0.01)::DECIMAL(10, 2) END AS carrier_late_pct
FROM g
