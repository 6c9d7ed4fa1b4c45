WITH bought AS (
  SELECT DISTINCT c.customer_unique_id AS person, coalesce(t.product_category_name_english, p.product_category_name, 'Unknown') AS category
  FROM order_items i JOIN shop_orders o USING (order_id) JOIN shop_customers c USING (customer_id) JOIN products p USING (product_id)
  LEFT JOIN category_translation t USING (product_category_name)
  WHERE o.order_status = 'delivered'),
buyers AS (SELECT category, count(*) AS n FROM bought GROUP BY 1)
SELECT a.category AS category_name, b.category AS other_category, any_value(x.n) AS buyers, any_value(y.n) AS other_buyers,
  count(*) AS shared_buyers, 100.0::DOUBLE * count(*) / any_value(x.n) AS shared_pct,
  count(*)::DOUBLE * (SELECT count(DISTINCT person) FROM bought) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.person = b.person AND a.category <> b.category
JOIN buyers x ON x.category = a.category JOIN buyers y ON y.category = b.category
GROUP BY 1, 2
