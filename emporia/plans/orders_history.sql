WITH versions AS (
  SELECT *, NULL::TIMESTAMP AS valid_from FROM (SELECT DISTINCT * FROM shop_orders)
  UNION ALL BY NAME
  SELECT * EXCLUDE (order_version, changed_at, exported_at), changed_at AS valid_from
  FROM (SELECT DISTINCT * EXCLUDE (exported_at), NULL AS exported_at FROM order_changes)
  QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY order_version DESC) = 1),
texts AS (
  SELECT *, concat_ws('|', customer_id, order_status, order_purchase_timestamp, coalesce(order_approved_at::VARCHAR, '-'),
    coalesce(order_delivered_carrier_date::VARCHAR, '-'), coalesce(order_delivered_customer_date::VARCHAR, '-'), order_estimated_delivery_date) AS state
  FROM versions),
changes AS (
  SELECT * FROM texts
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST))
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
  order_delivered_customer_date, order_estimated_delivery_date, valid_from,
  lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST) AS valid_to, valid_to IS NULL AS is_current
FROM changes
