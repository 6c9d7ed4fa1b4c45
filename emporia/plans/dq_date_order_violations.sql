-- Reference result of dq_date_order_violations in plain SQL over the raw tables.
SELECT 'approval_before_purchase' AS check_name, COUNT(*) FILTER (WHERE order_approved_at < order_purchase_timestamp) AS violating_orders FROM shop_orders
UNION ALL SELECT 'delivery_before_purchase', COUNT(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) FROM shop_orders
UNION ALL SELECT 'delivery_before_carrier', COUNT(*) FILTER (WHERE order_delivered_customer_date < order_delivered_carrier_date) FROM shop_orders
