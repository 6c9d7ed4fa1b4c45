-- Reference result of dq_dup_order_items in plain SQL over the raw tables.
SELECT order_id, order_item_id, COUNT(*) AS duplicate_count FROM order_items GROUP BY 1, 2 HAVING COUNT(*) > 1
