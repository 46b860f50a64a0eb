WITH g AS (SELECT count(*) AS c FROM pos_detail GROUP BY store_code, channel, category, product_code, product_name, period)
SELECT count(*)::BIGINT AS key_months, avg(c) AS mean_rows, quantile_cont(c, 0.99) AS p99_rows, max(c)::BIGINT AS max_rows FROM g
