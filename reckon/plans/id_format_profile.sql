WITH b AS (
  SELECT folder, tkt_stk, regexp_replace(tkt_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS t, regexp_full_match(regexp_replace(tkt_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[0-9]+') AND length(regexp_replace(tkt_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) <> 13 AS offw FROM tickets
), g AS (
  SELECT folder, count(*)::BIGINT AS rows, count(*) FILTER (WHERE t IS NULL OR t = '')::BIGINT AS blank,
    count(*) FILTER (WHERE regexp_full_match(t, '[0-9]{13}'))::BIGINT AS digits13, count(*) FILTER (WHERE contains(t, '.'))::BIGINT AS with_decimal,
    count(*) FILTER (WHERE regexp_matches(t, '[^0-9.]'))::BIGINT AS non_digit, count(*) FILTER (WHERE offw)::BIGINT AS offwidth_rows,
    count(DISTINCT t) FILTER (WHERE offw)::BIGINT AS offwidth_distinct,
    coalesce(string_agg(DISTINCT tkt_stk, '|' ORDER BY tkt_stk) FILTER (WHERE offw), '') AS offwidth_stocks
  FROM b GROUP BY folder
), l AS (
  SELECT folder, string_agg(len || ':' || n, '|' ORDER BY len) AS lengths FROM (
    SELECT folder, length(t) AS len, count(*) AS n FROM b WHERE t IS NOT NULL AND t <> '' GROUP BY ALL) GROUP BY folder
)
SELECT g.*, coalesce(l.lengths, '') AS lengths FROM g LEFT JOIN l USING (folder)
