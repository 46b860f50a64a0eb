WITH c AS (
  SELECT nullif(regexp_extract(regexp_replace(category, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '^([0-9]+)', 1), '') AS code, regexp_replace(category, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS label
  FROM pos_detail WHERE category IS NOT NULL
)
SELECT code, string_agg(DISTINCT label, '|' ORDER BY label) AS labels, count(*)::BIGINT AS rows,
  CASE WHEN code IN ('11', '12', '13', '15', '16', '17', '18') THEN 'wanted' WHEN code IN ('01', '02') THEN 'done'
       WHEN code >= '11' AND code <= '18' THEN 'gap' ELSE 'outside' END AS status
FROM c WHERE code IS NOT NULL GROUP BY code
