-- Reference result of dim_customers in plain SQL over the raw tables.
SELECT customer_id, customer_unique_id, customer_city, customer_state, customer_zip_code_prefix FROM shop_customers
