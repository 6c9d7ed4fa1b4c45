-- Reference result of dq_review_scores in plain SQL over the raw tables.
SELECT review_score, COUNT(*) AS review_count FROM reviews GROUP BY 1
