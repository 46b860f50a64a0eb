WITH b AS (
  SELECT CASE WHEN period IS NOT NULL THEN period WHEN NOT (nullif(regexp_replace(date_raw, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL) THEN 'unparsed' ELSE 'blank' END AS bucket, * FROM pos_detail
)
SELECT bucket, count(*)::BIGINT AS rows, sum(coalesce(qty, 0)) AS qty, sum(coalesce(gross, 0)) AS gross, sum(coalesce(net, 0)) AS net,
  sum(coalesce(discount, 0)) AS discount FROM b GROUP BY bucket
UNION ALL
SELECT 'total', count(*)::BIGINT, sum(coalesce(qty, 0)), sum(coalesce(gross, 0)), sum(coalesce(net, 0)), sum(coalesce(discount, 0)) FROM pos_detail
