WITH v AS (
  SELECT 'product_name' AS "column", product_code, product_name AS value, net FROM pos_detail WHERE product_code IS NOT NULL
  UNION ALL SELECT 'system_name', product_code, system_name, net FROM pos_detail WHERE product_code IS NOT NULL
), pv AS (SELECT "column", product_code, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
lead AS (
  SELECT "column", product_code, count(*) AS variants FROM pv GROUP BY ALL HAVING count(*) > 5
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY variants DESC, product_code) AS rank FROM lead
), tot AS (
  SELECT product_code, count(*) AS rows, sum(coalesce(net, 0)) AS net FROM pos_detail WHERE product_code IS NOT NULL GROUP BY ALL
), ex AS (
  SELECT "column", product_code, string_agg(value, '|' ORDER BY r) AS examples FROM (
    SELECT *, row_number() OVER (PARTITION BY "column", product_code ORDER BY n DESC, value) AS r FROM pv) WHERE r <= 3 GROUP BY ALL
)
SELECT r."column", r.product_code, r.rank::INTEGER AS rank, r.variants::BIGINT AS variants, t.rows::BIGINT AS rows, t.net, ex.examples
FROM ranked r JOIN tot t USING (product_code) JOIN ex USING ("column", product_code) WHERE r.rank <= 5
