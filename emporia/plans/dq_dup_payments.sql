-- Reference result of dq_dup_payments in plain SQL over the raw tables.
SELECT order_id, payment_sequential, COUNT(*) AS duplicate_count FROM payments GROUP BY 1, 2 HAVING COUNT(*) > 1
