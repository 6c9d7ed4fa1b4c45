-- Reference result of sales_total_customers in plain SQL over the raw tables.
SELECT COUNT(DISTINCT c.customer_unique_id) AS total_customers FROM (SELECT * FROM shop_orders WHERE order_status = 'delivered') o JOIN shop_customers c ON c.customer_id = o.customer_id
