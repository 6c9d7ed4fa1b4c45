-- Reference result of clean_payments in plain SQL over the raw tables.
SELECT order_id, payment_sequential, payment_type, payment_installments,
  CAST(CAST(payment_value AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS payment_value FROM payments
