-- Reference result of dim_date in plain SQL over the raw tables.
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(date_trunc('month', d) AS DATE) AS month_start,
  dayname(d) AS day_of_week FROM (SELECT UNNEST(generate_series(CAST(MIN(order_purchase_timestamp) AS DATE), CAST(MAX(order_purchase_timestamp) AS DATE), INTERVAL 1 DAY)) AS d FROM shop_orders)
