WITH books AS (SELECT * FROM sheet_rows WHERE NOT starts_with(source_file, '~$') AND NOT contains(lower(source_file), 'duplicate_analysis')),
t AS (SELECT source_file, sheet, row_no, list_transform(cells, lambda c: regexp_replace(c, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS t FROM books WHERE row_no <= 10),
h AS (SELECT source_file, sheet, min(row_no) AS header_row, arg_min(t, row_no) AS t FROM t WHERE list_contains(t, '商品编码') GROUP BY ALL),
lk AS (
  SELECT source_file, sheet, header_row, list_position(t, '商品编码') AS pc, list_position(t, '系统商品名称') AS ps FROM h
  WHERE len(list_filter(t, lambda c: c IS NOT NULL AND c <> '')) <= 6
    AND (list_contains(t, '系统商品名称') OR NOT list_bool_or(list_transform(t, lambda c: coalesce(contains(c, '日期'), false))))
), rows AS (
  SELECT nullif(regexp_replace(b.cells[lk.pc], '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') AS code, CASE WHEN lk.ps IS NOT NULL THEN nullif(regexp_replace(b.cells[lk.ps], '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') END AS system_name, b.source_file, b.sheet, b.row_no
  FROM books b JOIN lk USING (source_file, sheet) WHERE b.row_no > lk.header_row
)
SELECT code, min({'f': source_file, 's': sheet, 'r': row_no, 'n': system_name}).n AS system_name,
  min({'f': source_file, 's': sheet, 'r': row_no}).f AS source_file, min({'f': source_file, 's': sheet, 'r': row_no}).s AS sheet,
  min({'f': source_file, 's': sheet, 'r': row_no}).r AS row_no
FROM rows WHERE code IS NOT NULL AND system_name IS NOT NULL GROUP BY code
