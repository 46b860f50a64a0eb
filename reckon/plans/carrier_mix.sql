WITH t AS (
  SELECT coalesce(nullif(regexp_replace(flight_carrier, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), ''), '(blank)') AS carrier, regexp_full_match(regexp_replace(tkt_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[0-9]+') AND length(regexp_replace(tkt_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) <> 13 AS off FROM tickets
), g AS (SELECT carrier, count(*) AS rows, count(*) FILTER (WHERE off) AS offwidth_rows FROM t GROUP BY carrier)
SELECT carrier, rows::BIGINT AS rows, offwidth_rows::BIGINT AS offwidth_rows, rows / sum(rows) OVER () AS share_all,
  CASE WHEN sum(offwidth_rows) OVER () > 0 THEN offwidth_rows / sum(offwidth_rows) OVER () END AS share_offwidth FROM g
