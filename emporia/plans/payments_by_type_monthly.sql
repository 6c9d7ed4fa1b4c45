-- Reference result of payments_by_type_monthly in plain SQL over the raw tables.
WITH p AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m, p.* FROM payments p JOIN shop_orders o USING (order_id) WHERE o.order_status = 'delivered'),
paid AS (SELECT order_id, SUM(payment_value) AS c FROM payments GROUP BY 1),
cost AS (SELECT order_id, SUM(price) AS c FROM order_items GROUP BY 1),
a AS (SELECT m, payment_type, COUNT(*) AS n, COUNT(DISTINCT order_id) AS o, SUM(payment_value) AS v, SUM(payment_installments) AS i FROM p GROUP BY 1, 2),
b AS (SELECT m, payment_type, SUM(paid.c) AS t, COALESCE(SUM(cost.c), 0) AS r
      FROM (SELECT DISTINCT m, payment_type, order_id FROM p) JOIN paid USING (order_id) LEFT JOIN cost USING (order_id) GROUP BY 1, 2)
SELECT a.m AS order_month, a.payment_type, n AS payment_records, o AS paid_orders, CAST(v * 0.01 AS DECIMAL(18,2)) AS payment_value,
       CAST(((200 * i + n) // (2 * n)) * 0.01 AS DECIMAL(10,2)) AS avg_installments,
       CAST(t * 0.01 AS DECIMAL(18,2)) AS order_payment_total, CAST(r * 0.01 AS DECIMAL(18,2)) AS item_revenue, CAST((t - r) * 0.01 AS DECIMAL(18,2)) AS difference
FROM a JOIN b ON a.m = b.m AND a.payment_type = b.payment_type
