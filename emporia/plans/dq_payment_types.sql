-- Reference result of dq_payment_types in plain SQL over the raw tables.
SELECT payment_type, COUNT(*) AS payment_records, SUM(payment_value) AS total_payment_value FROM payments GROUP BY 1
