SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS order_month, c.customer_state, p.category_name,
  (sum(i.price) * 0.01)::DECIMAL(18, 2) AS total_revenue, count(DISTINCT i.order_id) AS total_orders,
  count(DISTINCT c.customer_unique_id) AS unique_customers,
  (((2 * sum(i.price) + count(DISTINCT i.order_id)) // (2 * count(DISTINCT i.order_id))) * 0.01)::DECIMAL(18, 2) AS average_order_value
FROM order_items i JOIN shop_orders o USING (order_id) JOIN shop_customers c USING (customer_id)
LEFT JOIN (
  SELECT product_id, coalesce(t.product_category_name_english, q.product_category_name, 'Unknown') AS category_name
  FROM products q LEFT JOIN category_translation t USING (product_category_name)) p USING (product_id)
WHERE o.order_status = 'delivered'
GROUP BY CUBE (1, 2, 3)
HAVING grouping(p.category_name) = 1 OR p.category_name IS NOT NULL
