WITH d AS (SELECT source_file, CASE WHEN starts_with(regexp_replace(proposed_adjustment, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), 'Keep') THEN 'keep' WHEN starts_with(regexp_replace(proposed_adjustment, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), 'Adjust') THEN 'adjust' WHEN starts_with(regexp_replace(proposed_adjustment, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), 'TBC') THEN 'tbc' ELSE 'other' END AS cls, total_amount_hkd FROM dup_details),
u AS (SELECT 'file' AS level, source_file, cls, total_amount_hkd FROM d UNION ALL SELECT 'all', NULL, cls, total_amount_hkd FROM d)
SELECT level, source_file, count(*)::BIGINT AS rows, count(*) FILTER (WHERE cls = 'keep')::BIGINT AS keep, count(*) FILTER (WHERE cls = 'adjust')::BIGINT AS adjust,
  count(*) FILTER (WHERE cls = 'tbc')::BIGINT AS tbc, count(*) FILTER (WHERE cls = 'other')::BIGINT AS other,
  coalesce(sum(coalesce(total_amount_hkd, 0)) FILTER (WHERE cls = 'adjust'), 0) AS adjust_amount,
  count(*) FILTER (WHERE cls = 'adjust') / count(*) AS adjust_share
FROM u GROUP BY ALL
