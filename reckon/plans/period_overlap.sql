SELECT period, count(DISTINCT source_file)::BIGINT AS n_files, string_agg(DISTINCT source_file, '|' ORDER BY source_file) AS files,
  count(*)::BIGINT AS rows
FROM pos_detail WHERE period IS NOT NULL GROUP BY period HAVING count(DISTINCT source_file) > 1
