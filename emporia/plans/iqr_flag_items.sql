-- Reference result of iqr_flag_items in plain SQL over the raw tables.
WITH fi AS (SELECT quantile_cont(price / 100.0, 0.25) FILTER (WHERE price > 0) AS pq1, quantile_cont(price / 100.0, 0.75) FILTER (WHERE price > 0) AS pq3,
  quantile_cont(freight_value / 100.0, 0.25) FILTER (WHERE freight_value >= 0) AS fq1, quantile_cont(freight_value / 100.0, 0.75) FILTER (WHERE freight_value >= 0) AS fq3 FROM order_items),
it AS (SELECT i.*, COALESCE(price > 0 AND (price / 100.0 < pq1 - 1.5 * (pq3 - pq1) OR price / 100.0 > pq3 + 1.5 * (pq3 - pq1)), false) AS price_outlier,
  COALESCE(freight_value >= 0 AND (freight_value / 100.0 < fq1 - 1.5 * (fq3 - fq1) OR freight_value / 100.0 > fq3 + 1.5 * (fq3 - fq1)), false) AS freight_outlier,
  freight_value >= 0 AND freight_value / 100.0 < fq1 - 1.5 * (fq3 - fq1) AS f_low, pq3 + 1.5 * (pq3 - pq1) AS p_hi, fq3 + 1.5 * (fq3 - fq1) AS f_hi
  FROM order_items i, fi) SELECT order_id, order_item_id, product_id, CAST(CAST(price AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS price,
  CAST(CAST(freight_value AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS freight_value, price_outlier, freight_outlier FROM it
