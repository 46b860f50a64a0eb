WITH s AS (SELECT source_file, count(*)::BIGINT AS source_rows FROM tickets GROUP BY source_file),
r AS (
  SELECT regexp_replace(source_file, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS source_file, sum(CAST(trunc(coalesce(total_ticket_number_count, 0)) AS BIGINT))::BIGINT AS reported FROM dup_summary
  WHERE NOT (nullif(regexp_replace(source_file, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL) AND NOT starts_with(lower(regexp_replace(source_file, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')), 'grand') GROUP BY 1
), j AS (SELECT coalesce(s.source_file, r.source_file) AS source_file, s.source_rows, r.reported FROM s FULL JOIN r USING (source_file))
SELECT source_file, source_rows, reported, reported - source_rows AS diff,
  CASE WHEN source_rows IS NULL THEN 'not_in_source' WHEN reported IS NULL THEN 'not_read' WHEN reported = source_rows THEN 'match' ELSE 'differs' END AS status,
  (source_rows IS NULL) OR (reported IS NOT NULL AND reported <> source_rows) AS failure
FROM j
