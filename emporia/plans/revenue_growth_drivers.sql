WITH lines AS (
  SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month, customer_state, customer_unique_id, order_id, price
  FROM shop_orders JOIN shop_customers USING (customer_id) JOIN order_items USING (order_id) WHERE order_status = 'delivered'),
months AS (
  SELECT order_month, customer_state, count(DISTINCT customer_unique_id)::DOUBLE AS persons,
    count(DISTINCT order_id)::DOUBLE AS orders, count(*)::DOUBLE AS items, sum(price)::BIGINT AS cents
  FROM lines GROUP BY GROUPING SETS ((order_month, customer_state), (order_month))),
pairs AS (
  SELECT a.*, a.cents - b.cents AS change,
    CASE WHEN a.cents = b.cents THEN a.cents ELSE (a.cents - b.cents) / ln(a.cents::DOUBLE / b.cents) END / 100 AS scale,
    a.persons / b.persons AS f1, (a.orders / a.persons) / (b.orders / b.persons) AS f2,
    (a.items / a.orders) / (b.items / b.orders) AS f3, (a.cents / a.items) / (b.cents / b.items) AS f4
  FROM months a JOIN months b ON b.order_month = a.order_month - INTERVAL 1 MONTH AND a.customer_state IS NOT DISTINCT FROM b.customer_state
  WHERE a.cents > 0 AND b.cents > 0 AND a.order_month >= DATE '2017-02-01')
SELECT order_month, customer_state, (cents * 0.01)::DECIMAL(18, 2) AS revenue, (change * 0.01)::DECIMAL(18, 2) AS revenue_change,
  round(scale * ln(f1), 2)::DECIMAL(18, 2) AS customers_part, round(scale * ln(f2), 2)::DECIMAL(18, 2) AS frequency_part,
  round(scale * ln(f3), 2)::DECIMAL(18, 2) AS basket_part, round(scale * ln(f4), 2)::DECIMAL(18, 2) AS price_part
FROM pairs
