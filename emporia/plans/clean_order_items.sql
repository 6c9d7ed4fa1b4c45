-- Reference result of clean_order_items in plain SQL over the raw tables.
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
  CAST(CAST(price AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS price, CAST(CAST(freight_value AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS freight_value FROM order_items
