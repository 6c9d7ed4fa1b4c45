-- Reference result of sales_delivered_orders in plain SQL over the raw tables.
SELECT COUNT(*) AS total_orders FROM shop_orders WHERE order_status = 'delivered'
