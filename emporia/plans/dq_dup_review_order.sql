-- Reference result of dq_dup_review_order in plain SQL over the raw tables.
SELECT review_id, order_id, COUNT(*) AS duplicate_count FROM reviews GROUP BY 1, 2 HAVING COUNT(*) > 1
