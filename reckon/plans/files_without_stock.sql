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
)
SELECT source_file FROM ren WHERE NOT (starts_with(source_file, '~$') OR contains(lower(source_file), 'duplicate_analysis')) GROUP BY source_file HAVING NOT bool_or(upper(renamed) = 'TKT STK')
