WITH cm_pairs AS (
  SELECT DISTINCT CASE WHEN o IS NULL OR o = '' OR o IN ('(空白)', '（空白）', '<空白>', '空白') THEN '' ELSE o END AS orig, m AS mapped
  FROM (SELECT regexp_replace(orig, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS o, nullif(regexp_replace(mapped, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') AS m FROM channel_map) WHERE m IS NOT NULL
), cmap AS (
  SELECT orig, min(mapped) AS mapped FROM cm_pairs GROUP BY orig HAVING count(DISTINCT mapped) = 1
),
per AS (SELECT channel, count(*)::BIGINT AS rows, sum(coalesce(net, 0)) AS net FROM pos_detail GROUP BY channel)
SELECT p.channel, coalesce(cmap.mapped, p.channel) AS mapped_channel, cmap.mapped IS NOT NULL AS mapped, p.rows, p.net
FROM per p LEFT JOIN cmap ON coalesce(regexp_replace(p.channel, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') = cmap.orig
