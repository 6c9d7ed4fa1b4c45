-- Reference result of dq_row_counts in plain SQL over the raw tables.
SELECT 'shop_orders' AS table_name, COUNT(*) AS row_count FROM shop_orders UNION ALL SELECT 'shop_customers', COUNT(*) FROM shop_customers
UNION ALL SELECT 'order_items', COUNT(*) FROM order_items UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'payments', COUNT(*) FROM payments UNION ALL SELECT 'reviews', COUNT(*) FROM reviews
UNION ALL SELECT 'category_translation', COUNT(*) FROM category_translation
