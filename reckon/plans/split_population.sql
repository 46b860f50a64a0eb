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
t AS (SELECT folder, source_file, coalesce(f.has_coupon, false) AS w, (CASE WHEN regexp_full_match(nullif(regexp_replace(tkt_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), ''), '[0-9]+(\.[0-9]+)?') THEN (CASE WHEN regexp_replace(regexp_extract(nullif(regexp_replace(tkt_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), ''), '^([0-9]+)', 1), '^0+', '') = '' THEN '0' ELSE regexp_replace(regexp_extract(nullif(regexp_replace(tkt_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), ''), '^([0-9]+)', 1), '^0+', '') END) ELSE nullif(regexp_replace(tkt_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') END) AS k FROM tickets LEFT JOIN flags f USING (source_file)),
a AS (
  SELECT folder, count(DISTINCT source_file) FILTER (WHERE w)::BIGINT AS files_with, count(DISTINCT source_file) FILTER (WHERE NOT w)::BIGINT AS files_without,
    count(*) FILTER (WHERE w)::BIGINT AS rows_with, count(*) FILTER (WHERE NOT w)::BIGINT AS rows_without FROM t GROUP BY folder
), b AS (
  SELECT folder, count(*) FILTER (WHERE a AND b)::BIGINT AS tickets_both FROM (
    SELECT folder, k, bool_or(w) AS a, bool_or(NOT w) AS b FROM t WHERE k IS NOT NULL GROUP BY ALL) GROUP BY folder
)
SELECT a.*, coalesce(b.tickets_both, 0)::BIGINT AS tickets_both FROM a LEFT JOIN b USING (folder)
