WITH d AS (
  SELECT folder, CASE WHEN regexp_replace(regexp_replace(tkt_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '^0+', '') = '' THEN '0' ELSE regexp_replace(regexp_replace(tkt_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '^0+', '') END AS k, length(regexp_replace(tkt_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) = 13 AS is13
  FROM tickets WHERE regexp_full_match(regexp_replace(tkt_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[0-9]+')
), p AS (SELECT folder, k, bool_or(is13) AS c13, bool_or(NOT is13) AS co FROM d GROUP BY ALL),
pairs AS (SELECT a.folder AS folder_a, b.folder AS folder_b FROM (SELECT DISTINCT folder FROM tickets) a, (SELECT DISTINCT folder FROM tickets) b WHERE a.folder < b.folder),
s AS (
  SELECT a.folder AS folder_a, b.folder AS folder_b, count(*) AS shared, count(*) FILTER (WHERE (a.c13 AND b.c13) OR (a.co AND b.co)) AS same_class
  FROM p a JOIN p b ON a.k = b.k AND a.folder < b.folder GROUP BY ALL
), m AS (SELECT folder, count(*) FILTER (WHERE c13 AND co) AS mixed FROM p GROUP BY folder)
SELECT pairs.folder_a, pairs.folder_b, coalesce(s.shared, 0)::BIGINT AS shared, coalesce(s.same_class, 0)::BIGINT AS same_class,
  (coalesce(s.shared, 0) - coalesce(s.same_class, 0))::BIGINT AS lost, coalesce(ma.mixed, 0)::BIGINT AS mixed_a, coalesce(mb.mixed, 0)::BIGINT AS mixed_b
FROM pairs LEFT JOIN s USING (folder_a, folder_b) LEFT JOIN m ma ON ma.folder = pairs.folder_a LEFT JOIN m mb ON mb.folder = pairs.folder_b
