-- Reference result of dq_range_violations in plain SQL over the raw tables.
SELECT 'price_nonpositive' AS check_name, COUNT(*) FILTER (WHERE price <= 0) AS violating_rows FROM order_items
UNION ALL SELECT 'freight_negative', COUNT(*) FILTER (WHERE freight_value < 0) FROM order_items
UNION ALL SELECT 'payment_negative', COUNT(*) FILTER (WHERE payment_value < 0) FROM payments
UNION ALL SELECT 'payment_zero', COUNT(*) FILTER (WHERE payment_value = 0) FROM payments
UNION ALL SELECT 'review_score_invalid', COUNT(*) FILTER (WHERE review_score < 1 OR review_score > 5) FROM reviews
