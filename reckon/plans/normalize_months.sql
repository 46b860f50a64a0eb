SELECT date_raw, (CASE WHEN regexp_matches(replace(translate(regexp_replace(date_raw, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '/年', '--'), '月', ''), '^([0-9]{4})-([0-9]{1,2})([^0-9]|$)') AND TRY_CAST(regexp_extract(replace(translate(regexp_replace(date_raw, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '/年', '--'), '月', ''), '^([0-9]{4})-([0-9]{1,2})([^0-9]|$)', 2) AS INTEGER) BETWEEN 1 AND 12 THEN regexp_extract(replace(translate(regexp_replace(date_raw, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '/年', '--'), '月', ''), '^([0-9]{4})-([0-9]{1,2})([^0-9]|$)', 1) || '-' || lpad(regexp_extract(replace(translate(regexp_replace(date_raw, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '/年', '--'), '月', ''), '^([0-9]{4})-([0-9]{1,2})([^0-9]|$)', 2), 2, '0') END) AS period,
  CASE WHEN (nullif(regexp_replace(date_raw, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL) THEN 'blank' WHEN (CASE WHEN regexp_matches(replace(translate(regexp_replace(date_raw, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '/年', '--'), '月', ''), '^([0-9]{4})-([0-9]{1,2})([^0-9]|$)') AND TRY_CAST(regexp_extract(replace(translate(regexp_replace(date_raw, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '/年', '--'), '月', ''), '^([0-9]{4})-([0-9]{1,2})([^0-9]|$)', 2) AS INTEGER) BETWEEN 1 AND 12 THEN regexp_extract(replace(translate(regexp_replace(date_raw, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '/年', '--'), '月', ''), '^([0-9]{4})-([0-9]{1,2})([^0-9]|$)', 1) || '-' || lpad(regexp_extract(replace(translate(regexp_replace(date_raw, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '/年', '--'), '月', ''), '^([0-9]{4})-([0-9]{1,2})([^0-9]|$)', 2), 2, '0') END) IS NOT NULL THEN 'ok' ELSE 'unparsed' END AS status, count(*)::BIGINT AS rows
FROM pos_detail GROUP BY date_raw
