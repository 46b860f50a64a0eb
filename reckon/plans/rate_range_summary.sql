WITH r AS (SELECT CASE WHEN length(regexp_replace(flight_yearmonth, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) >= 7 THEN substr(regexp_replace(flight_yearmonth, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), 1, 4) ELSE '?' END AS year, rate_range, row_count, total_amount_hkd FROM rate_ranges),
u AS (SELECT * FROM r UNION ALL SELECT 'all', rate_range, row_count, total_amount_hkd FROM r)
SELECT year, rate_range, sum(coalesce(row_count, 0)) AS rows, sum(coalesce(total_amount_hkd, 0)) AS amount FROM u GROUP BY ALL
