WITH r AS (
  SELECT source_file, sheet, row_no, NOT coalesce(list_bool_or(list_transform(cells, lambda c: NOT (nullif(regexp_replace(c, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL))), false) AS blank FROM sheet_rows
), g AS (SELECT source_file, sheet, count(*) AS rows, count(*) FILTER (WHERE NOT blank) AS data_rows, max(row_no) FILTER (WHERE NOT blank) AS last FROM r GROUP BY ALL)
SELECT g.source_file, g.sheet, g.rows::BIGINT AS rows, g.data_rows::BIGINT AS data_rows,
  count(*) FILTER (WHERE r.blank AND g.last IS NOT NULL AND r.row_no < g.last)::BIGINT AS interior_blank,
  count(*) FILTER (WHERE r.blank AND (g.last IS NULL OR r.row_no > g.last))::BIGINT AS trailing_blank
FROM g JOIN r USING (source_file, sheet) GROUP BY ALL
