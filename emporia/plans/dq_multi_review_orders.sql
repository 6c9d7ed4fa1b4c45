-- Reference result of dq_multi_review_orders in plain SQL over the raw tables.
SELECT order_id, COUNT(*) AS review_count FROM reviews GROUP BY 1 HAVING COUNT(*) > 1
