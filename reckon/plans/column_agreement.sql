WITH c AS (
  SELECT CASE WHEN product_name IS NULL AND system_name IS NULL THEN 'both_null' WHEN system_name IS NULL THEN 'only_a'
              WHEN product_name IS NULL THEN 'only_b' WHEN product_name = system_name THEN 'equal' ELSE 'different' END AS class
  FROM pos_detail
)
SELECT class, count(*)::BIGINT AS rows, count(*) / sum(count(*)) OVER () AS share FROM c GROUP BY class
