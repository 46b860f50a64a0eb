WITH u AS (
  SELECT 'sheet_rows' AS origin, source_file, count(*)::BIGINT AS lines FROM sheet_rows GROUP BY source_file
  UNION ALL SELECT 'ticket_headers', source_file, count(*)::BIGINT FROM ticket_headers GROUP BY source_file
)
SELECT origin, source_file, lines, starts_with(source_file, '~$') OR contains(lower(source_file), 'duplicate_analysis') AS excluded,
  CASE WHEN starts_with(source_file, '~$') THEN 'lock' WHEN contains(lower(source_file), 'duplicate_analysis') THEN 'output' END AS reason FROM u
