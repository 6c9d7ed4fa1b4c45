-- Reference result of dq_item_value_range in plain SQL over the raw tables.
SELECT MIN(price) AS min_price, MAX(price) AS max_price,
  CAST(CAST((200 * SUM(price) + COUNT(price)) // (2 * COUNT(price)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_price,
  MIN(freight_value) AS min_freight, MAX(freight_value) AS max_freight FROM order_items
