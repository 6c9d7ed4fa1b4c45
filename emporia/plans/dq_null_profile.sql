-- Reference result of dq_null_profile in plain SQL over the raw tables.
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(order_id) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(order_id)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(customer_id) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(customer_id)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(order_status) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(order_status)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(order_purchase_timestamp) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(order_purchase_timestamp)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(order_approved_at) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(order_approved_at)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(order_delivered_carrier_date) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(order_delivered_carrier_date)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(order_delivered_customer_date) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(order_delivered_customer_date)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(order_estimated_delivery_date) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(order_estimated_delivery_date)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM shop_orders
UNION ALL SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(customer_id) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(customer_id)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM shop_customers
UNION ALL SELECT 'shop_customers' AS table_name, 'customer_unique_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(customer_unique_id) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(customer_unique_id)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM shop_customers
UNION ALL SELECT 'shop_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(customer_zip_code_prefix) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(customer_zip_code_prefix)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM shop_customers
UNION ALL SELECT 'shop_customers' AS table_name, 'customer_city' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(customer_city) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(customer_city)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM shop_customers
UNION ALL SELECT 'shop_customers' AS table_name, 'customer_state' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(customer_state) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(customer_state)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM shop_customers
UNION ALL SELECT 'order_items' AS table_name, 'order_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(order_id) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(order_id)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(order_item_id) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(order_item_id)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'product_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(product_id) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(product_id)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'seller_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(seller_id) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(seller_id)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(shipping_limit_date) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(shipping_limit_date)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'price' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(price) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(price)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'freight_value' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(freight_value) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(freight_value)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM order_items
UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(product_id) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(product_id)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM products
UNION ALL SELECT 'products' AS table_name, 'product_category_name' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(product_category_name) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(product_category_name)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM products
UNION ALL SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(product_name_lenght) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(product_name_lenght)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM products
UNION ALL SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(product_description_lenght) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(product_description_lenght)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM products
UNION ALL SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(product_photos_qty) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(product_photos_qty)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM products
UNION ALL SELECT 'products' AS table_name, 'product_weight_g' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(product_weight_g) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(product_weight_g)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM products
UNION ALL SELECT 'products' AS table_name, 'product_length_cm' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(product_length_cm) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(product_length_cm)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM products
UNION ALL SELECT 'products' AS table_name, 'product_height_cm' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(product_height_cm) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(product_height_cm)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM products
UNION ALL SELECT 'products' AS table_name, 'product_width_cm' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(product_width_cm) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(product_width_cm)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM products
UNION ALL SELECT 'payments' AS table_name, 'order_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(order_id) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(order_id)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM payments
UNION ALL SELECT 'payments' AS table_name, 'payment_sequential' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(payment_sequential) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(payment_sequential)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM payments
UNION ALL SELECT 'payments' AS table_name, 'payment_type' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(payment_type) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(payment_type)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM payments
UNION ALL SELECT 'payments' AS table_name, 'payment_installments' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(payment_installments) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(payment_installments)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM payments
UNION ALL SELECT 'payments' AS table_name, 'payment_value' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(payment_value) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(payment_value)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM payments
UNION ALL SELECT 'reviews' AS table_name, 'review_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(review_id) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(review_id)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM reviews
UNION ALL SELECT 'reviews' AS table_name, 'order_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(order_id) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(order_id)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM reviews
UNION ALL SELECT 'reviews' AS table_name, 'review_score' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(review_score) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(review_score)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM reviews
UNION ALL SELECT 'reviews' AS table_name, 'review_comment_title' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(review_comment_title) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(review_comment_title)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM reviews
UNION ALL SELECT 'reviews' AS table_name, 'review_comment_message' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(review_comment_message) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(review_comment_message)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM reviews
UNION ALL SELECT 'reviews' AS table_name, 'review_creation_date' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(review_creation_date) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(review_creation_date)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM reviews
UNION ALL SELECT 'reviews' AS table_name, 'review_answer_timestamp' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(review_answer_timestamp) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(review_answer_timestamp)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM reviews
UNION ALL SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(product_category_name) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(product_category_name)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM category_translation
UNION ALL SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(product_category_name_english) AS missing_rows, CASE WHEN COUNT(*) > 0 THEN CAST(CAST(((20000 * (COUNT(*) - COUNT(product_category_name_english)) + (COUNT(*))) // (2 * (COUNT(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS missing_pct FROM category_translation
