-- Reference result of orders_items_payments in plain SQL over the raw tables.
WITH i AS (SELECT order_id, COUNT(*) AS n, SUM(price) AS c FROM order_items GROUP BY 1),
p AS (SELECT order_id, SUM(payment_value) AS c FROM payments GROUP BY 1)
SELECT COALESCE(i.order_id, p.order_id) AS order_id, COALESCE(i.n, 0) AS item_count, CAST(CAST(i.c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS item_revenue, CAST(CAST(p.c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS payment_total
FROM i FULL OUTER JOIN p ON i.order_id = p.order_id
