-- Reference result of dq_dup_single_keys in plain SQL over the raw tables.
SELECT 'shop_orders' AS table_name, order_id AS key_value, COUNT(*) AS duplicate_count FROM shop_orders GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'shop_customers', customer_id, COUNT(*) FROM shop_customers GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'products', product_id, COUNT(*) FROM products GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'category_translation', product_category_name, COUNT(*) FROM category_translation GROUP BY 2 HAVING COUNT(*) > 1
