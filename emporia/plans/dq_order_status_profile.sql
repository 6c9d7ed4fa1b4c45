-- Reference result of dq_order_status_profile in plain SQL over the raw tables.
SELECT order_status, COUNT(*) AS total_orders, CASE WHEN SUM(COUNT(*)) OVER () > 0 THEN CAST(CAST(((20000 * (COUNT(*)) + (SUM(COUNT(*)) OVER ())) // (2 * (SUM(COUNT(*)) OVER ()))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS percentage_of_orders FROM shop_orders GROUP BY 1
