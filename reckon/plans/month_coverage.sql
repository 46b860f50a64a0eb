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
r AS (
  SELECT folder, source_file, CASE WHEN regexp_full_match(regexp_replace(flight_yearmonth, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[0-9]{4}-(0[1-9]|1[0-2])') THEN regexp_replace(flight_yearmonth, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') END AS m,
    NOT (nullif(regexp_replace(flight_yearmonth, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL) AND NOT coalesce(regexp_full_match(regexp_replace(flight_yearmonth, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[0-9]{4}-(0[1-9]|1[0-2])'), false) AS bad, (nullif(regexp_replace(flight_yearmonth, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL) AS blank
  FROM tickets
), s AS (
  SELECT 'overall' AS level, 'all' AS scope, m, bad, blank FROM r UNION ALL SELECT 'folder', folder, m, bad, blank FROM r
  UNION ALL SELECT 'file', source_file, m, bad, blank FROM r
), g AS (
  SELECT level, scope, count(*)::BIGINT AS rows, min(m) AS first_month, max(m) AS last_month, count(DISTINCT m)::BIGINT AS months,
    list(DISTINCT m) FILTER (WHERE m IS NOT NULL) AS ms, count(*) FILTER (WHERE bad)::BIGINT AS malformed, count(*) FILTER (WHERE blank)::BIGINT AS blank
  FROM s GROUP BY ALL
), x AS (
  SELECT g.*, CASE WHEN first_month IS NULL THEN [] ELSE list_filter(
    [strftime(d, '%Y-%m') FOR d IN generate_series(CAST(first_month || '-01' AS DATE), CAST(last_month || '-01' AS DATE), INTERVAL 1 MONTH)],
    lambda z: NOT list_contains(ms, z)) END AS miss FROM g
), files AS (SELECT DISTINCT folder, source_file, NOT coalesce(f.has_yearmonth, false) AS without FROM tickets LEFT JOIN flags f USING (source_file)),
fw AS (
  SELECT 'overall' AS level, 'all' AS scope, count(*) FILTER (WHERE without) AS n FROM files
  UNION ALL SELECT 'folder', folder, count(*) FILTER (WHERE without) FROM files GROUP BY folder
  UNION ALL SELECT 'file', source_file, count(*) FILTER (WHERE without) FROM files GROUP BY source_file
)
SELECT level, scope, rows, first_month, last_month, months, len(miss)::BIGINT AS missing, array_to_string(miss, '|') AS missing_list, malformed, blank,
  coalesce(fw.n, 0)::BIGINT AS files_without
FROM x LEFT JOIN fw USING (level, scope)
