-- Reference result of fact_order_items in plain SQL over the raw tables.
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, CAST(CAST(i.price AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS price,
  CAST(CAST(i.freight_value AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS freight_value, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month
FROM order_items i LEFT JOIN shop_orders o ON o.order_id = i.order_id
