-- Reference result of delivery_detail in plain SQL over the raw tables.
SELECT o.order_id, c.customer_state, o.order_purchase_timestamp, o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
  CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_carrier_date AS DATE)) AS INTEGER) AS purchase_to_carrier,
  CAST(date_diff('day', CAST(o.order_delivered_carrier_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS carrier_to_customer,
  CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS purchase_to_customer,
  CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivered_vs_estimated
FROM shop_orders o LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND CAST(o.order_delivered_customer_date AS DATE) = DATE '2017-06-19'
