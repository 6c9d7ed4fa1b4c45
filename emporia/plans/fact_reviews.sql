-- Reference result of fact_reviews in plain SQL over the raw tables.
WITH latest AS (
  SELECT order_id, review_id, review_score, review_creation_date, review_answer_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST,
           review_creation_date DESC NULLS LAST, review_id DESC NULLS LAST, review_score DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1) SELECT * FROM latest
