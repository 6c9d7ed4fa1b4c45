-- Reference result of dq_date_range in plain SQL over the raw tables.
SELECT MIN(order_purchase_timestamp) AS first_purchase_timestamp, MAX(order_purchase_timestamp) AS last_purchase_timestamp FROM shop_orders
