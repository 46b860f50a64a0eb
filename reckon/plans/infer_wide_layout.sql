WITH books AS (
  SELECT * FROM sheet_rows WHERE starts_with(source_file, '宽表_') AND ends_with(source_file, '.xlsx')
    AND NOT starts_with(source_file, '~$') AND NOT contains(lower(source_file), 'duplicate_analysis')
), probe AS (
  SELECT source_file, sheet, row_no, len(list_filter(cells, lambda c: NOT (nullif(regexp_replace(c, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL))) AS filled FROM books WHERE row_no <= 10
), hdr AS (
  SELECT source_file, sheet, min({'neg': -filled, 'r': row_no}).r AS header_row FROM probe GROUP BY ALL
), cells AS (
  SELECT b.source_file, b.sheet, h.header_row, b.row_no, generate_subscripts(b.cells, 1) - 1 AS position, unnest(b.cells) AS cell
  FROM books b JOIN hdr h USING (source_file, sheet) WHERE b.row_no = h.header_row OR b.row_no = h.header_row - 1
), by_pos AS (
  SELECT source_file, sheet, header_row, position, max(cell) FILTER (WHERE row_no = header_row) AS header,
    max(nullif(regexp_replace(cell, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '')) FILTER (WHERE row_no <> header_row) AS title
  FROM cells GROUP BY ALL
), laid AS (
  SELECT *,
    last_value(CASE WHEN position >= 5 THEN title END IGNORE NULLS) OVER w AS btitle,
    max(CASE WHEN position >= 5 AND title IS NOT NULL THEN position END) OVER w AS block
  FROM by_pos WINDOW w AS (PARTITION BY source_file, sheet ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), cols AS (
  SELECT source_file, sheet, header_row, position, block,
    CASE WHEN contains(btitle, '商品数量') THEN 'qty_sum' WHEN contains(btitle, '应收金额') THEN 'gross_sum'
         WHEN contains(btitle, '实收金额') THEN 'net_sum' END AS measure, regexp_replace(header, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS period
  FROM laid WHERE position >= 5
), blocks AS (
  SELECT source_file, sheet, block, list(period ORDER BY position) AS ps FROM cols GROUP BY ALL
), same AS (
  SELECT source_file, sheet, count(DISTINCT ps) = 1 AS same_periods, bool_and(block IS NOT NULL) AS all_blocks FROM blocks GROUP BY ALL
), keys AS (
  SELECT source_file, sheet, list(regexp_replace(header, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') ORDER BY position) AS keys FROM laid WHERE position < 5 GROUP BY ALL
), verdict AS (
  SELECT coalesce(s.source_file, k.source_file) AS source_file, coalesce(s.sheet, k.sheet) AS sheet,
    coalesce(s.same_periods, false) AND coalesce(s.all_blocks, false)
      AND coalesce(k.keys = ['门店编码', '销售渠道', '产品分类', '商品编码', '商品名称'], false) AS ok
  FROM same s FULL JOIN keys k USING (source_file, sheet)
)
SELECT c.source_file, c.sheet, c.position::INTEGER AS position, c.measure, c.period, c.header_row, coalesce(v.ok, false) AS ok
FROM cols c LEFT JOIN verdict v USING (source_file, sheet)
