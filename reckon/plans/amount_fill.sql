WITH al AS (
  SELECT upper(regexp_replace(alias, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS key, min({'s': source, 'c': regexp_replace(canonical, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')}).c AS canonical FROM header_aliases GROUP BY 1
), ren AS (
  SELECT h.source_file, h.position, h.header, coalesce(al.canonical, regexp_replace(h.header, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS renamed
  FROM ticket_headers h LEFT JOIN al ON upper(regexp_replace(h.header, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) = al.key
), flags AS (
  SELECT source_file, bool_or(renamed = 'COUPON_NUMBER') AS has_coupon, bool_or(renamed = 'Flight YearMonth') AS has_yearmonth,
    bool_or(renamed = 'Days Gap') AS has_gap, bool_or(renamed = 'Gap Days 2') AS has_gap_alt,
    bool_or(renamed = 'PSR AMT') AS has_psr_amt, bool_or(renamed = 'ORIGINAL PSR AMT') AS has_orig_psr_amt,
    bool_or(renamed = 'Collected Tax') AS has_collected_tax
  FROM ren GROUP BY source_file
),
per AS (
  SELECT source_file, count(*) AS rows, count(psr_amt) AS f1, count(orig_psr_amt) AS f2, count(collected_tax) AS f3,
    count(*) FILTER (WHERE psr_amt <> 0) AS n1, count(*) FILTER (WHERE orig_psr_amt <> 0) AS n2, count(*) FILTER (WHERE collected_tax <> 0) AS n3
  FROM tickets GROUP BY source_file
), j AS (SELECT per.*, flags.* EXCLUDE (source_file) FROM per LEFT JOIN flags USING (source_file)),
l AS (
  SELECT source_file, 'psr_amt' AS column, coalesce(has_psr_amt, false) AS present, rows, f1 AS filled, n1 AS nonzero FROM j
  UNION ALL SELECT source_file, 'orig_psr_amt', coalesce(has_orig_psr_amt, false), rows, f2, n2 FROM j
  UNION ALL SELECT source_file, 'collected_tax', coalesce(has_collected_tax, false), rows, f3, n3 FROM j
)
SELECT source_file, "column", CASE WHEN NOT present THEN 'absent' WHEN filled = 0 THEN 'empty' ELSE 'filled' END AS status,
  rows::BIGINT AS rows, filled::BIGINT AS filled, nonzero::BIGINT AS nonzero, filled / rows AS filled_share,
  CASE WHEN filled > 0 THEN nonzero / filled END AS nonzero_share
FROM l
