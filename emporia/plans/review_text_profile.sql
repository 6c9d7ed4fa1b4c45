-- Reference result of review_text_profile in plain SQL over the raw tables.
WITH r AS (
  SELECT review_score, COALESCE(regexp_matches(review_comment_title, '[^ \t\n\r]'), false) AS t,
         COALESCE(regexp_matches(review_comment_message, '[^ \t\n\r]'), false) AS m, length(review_comment_message) AS l FROM reviews)
SELECT review_score, COUNT(*) AS review_count, 100.0 * COUNT(*) FILTER (t) / COUNT(*) AS title_pct, 100.0 * COUNT(*) FILTER (m) / COUNT(*) AS message_pct,
       100.0 * COUNT(*) FILTER (t OR m) / COUNT(*) AS any_text_pct, quantile_cont(l, 0.25) FILTER (m) AS length_q1,
       quantile_cont(l, 0.5) FILTER (m) AS length_median, quantile_cont(l, 0.75) FILTER (m) AS length_q3
FROM r GROUP BY 1
