-- Reference result of dq_dup_review_id in plain SQL over the raw tables.
SELECT review_id, COUNT(*) AS duplicate_count FROM reviews GROUP BY 1 HAVING COUNT(*) > 1
