WITH v AS (
  SELECT 'product_name' AS "column", product_code, count(DISTINCT product_name) AS n FROM pos_detail
  WHERE product_code IS NOT NULL AND product_name IS NOT NULL GROUP BY product_code
  UNION ALL
  SELECT 'system_name', product_code, count(DISTINCT system_name) FROM pos_detail
  WHERE product_code IS NOT NULL AND system_name IS NOT NULL GROUP BY product_code
)
SELECT "column", count(*)::BIGINT AS codes, count(*) FILTER (WHERE n > 1)::BIGINT AS multi, max(n)::BIGINT AS max_values, avg(n) AS mean_values
FROM v GROUP BY 1
