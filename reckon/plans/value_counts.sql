WITH v AS (
SELECT 'pos_detail.channel' AS "column", CASE WHEN (nullif(regexp_replace(channel, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL) THEN '(blank)' ELSE channel END AS value, count(*) AS rows,
  count(*) / (SELECT count(*) FROM pos_detail) AS share FROM pos_detail GROUP BY 2
UNION ALL SELECT 'tickets.collect_ccy', CASE WHEN (nullif(regexp_replace(collect_ccy, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL) THEN '(blank)' ELSE collect_ccy END, count(*), count(*) / (SELECT count(*) FROM tickets) FROM tickets GROUP BY 2
UNION ALL SELECT 'tickets.tkt_stk', CASE WHEN (nullif(regexp_replace(tkt_stk, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL) THEN '(blank)' ELSE tkt_stk END, count(*), count(*) / (SELECT count(*) FROM tickets) FROM tickets GROUP BY 2
UNION ALL SELECT 'tickets.flight_carrier', CASE WHEN (nullif(regexp_replace(flight_carrier, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL) THEN '(blank)' ELSE flight_carrier END, count(*), count(*) / (SELECT count(*) FROM tickets) FROM tickets GROUP BY 2
), r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value) AS rank FROM v)
SELECT "column", value, rows::BIGINT AS rows, rank::INTEGER AS rank, share FROM r WHERE rank <= 10
