WITH v AS (
  SELECT s.scope, a.attribute, product_code, a.value FROM (
    SELECT product_code, source_file,
      CASE WHEN (nullif(regexp_replace(product_name, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL) THEN '' ELSE product_name END AS pn,
      CASE WHEN (nullif(regexp_replace(category, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL) THEN '' ELSE category END AS cat
    FROM pos_detail WHERE product_code IS NOT NULL) d,
  LATERAL (SELECT 'overall' AS scope UNION ALL SELECT d.source_file) s,
  LATERAL (SELECT 'product_name' AS attribute, d.pn AS value UNION ALL SELECT 'category', d.cat) a
), c AS (
  SELECT scope, attribute, product_code, count(DISTINCT value) AS n, bool_or(value = '') AS has_blank FROM v GROUP BY ALL
)
SELECT scope, attribute, count(*)::BIGINT AS codes, count(*) FILTER (WHERE n > 1)::BIGINT AS drift,
  count(*) FILTER (WHERE n = 2 AND has_blank)::BIGINT AS blank_only,
  (count(*) FILTER (WHERE n > 1) - count(*) FILTER (WHERE n = 2 AND has_blank))::BIGINT AS real
FROM c GROUP BY ALL
