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
t AS (SELECT tickets.*, coalesce(f.has_coupon, false) AS hc, (CASE WHEN regexp_full_match(nullif(regexp_replace(tkt_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), ''), '[0-9]+(\.[0-9]+)?') THEN (CASE WHEN regexp_replace(regexp_extract(nullif(regexp_replace(tkt_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), ''), '^([0-9]+)', 1), '^0+', '') = '' THEN '0' ELSE regexp_replace(regexp_extract(nullif(regexp_replace(tkt_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), ''), '^([0-9]+)', 1), '^0+', '') END) ELSE nullif(regexp_replace(tkt_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') END) AS k, (CASE WHEN regexp_full_match(nullif(regexp_replace(tkt_set_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), ''), '[0-9]+(\.[0-9]+)?') THEN (CASE WHEN regexp_replace(regexp_extract(nullif(regexp_replace(tkt_set_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), ''), '^([0-9]+)', 1), '^0+', '') = '' THEN '0' ELSE regexp_replace(regexp_extract(nullif(regexp_replace(tkt_set_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), ''), '^([0-9]+)', 1), '^0+', '') END) ELSE nullif(regexp_replace(tkt_set_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') END) AS sk FROM tickets LEFT JOIN flags f USING (source_file)),
a AS (
  SELECT 'ticket_flight' AS preset, (k, regexp_replace(flight_no, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS key, count(DISTINCT ROW(regexp_replace(flight_date, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'))) AS n FROM t
  WHERE NOT hc AND k IS NOT NULL AND NOT (nullif(regexp_replace(flight_no, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL) GROUP BY ALL
  UNION ALL
  SELECT 'ticket_set', (sk, NULL::VARCHAR), count(DISTINCT (regexp_replace(flight_no, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), regexp_replace(flight_date, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'))) FROM t WHERE k IS NOT NULL AND sk IS NOT NULL GROUP BY ALL
), g AS (SELECT preset, count(*) AS keys, count(*) FILTER (WHERE n > 1) AS ambiguous FROM a GROUP BY preset),
p AS (SELECT * FROM (VALUES ('ticket_flight'), ('ticket_set')) v(preset))
SELECT p.preset, coalesce(keys, 0)::BIGINT AS keys, coalesce(ambiguous, 0)::BIGINT AS ambiguous,
  CASE WHEN coalesce(keys, 0) > 0 THEN ambiguous / keys END AS share
FROM p LEFT JOIN g USING (preset)
