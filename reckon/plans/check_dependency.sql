WITH v AS (
  SELECT DISTINCT 'product_name' AS attribute, product_code, product_name AS value FROM pos_detail WHERE product_code IS NOT NULL AND product_name IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'category', product_code, category FROM pos_detail WHERE product_code IS NOT NULL AND category IS NOT NULL
)
SELECT attribute, product_code, count(*)::BIGINT AS n_values, string_agg(value, '|' ORDER BY value) AS "values"
FROM v GROUP BY ALL HAVING count(*) > 1
