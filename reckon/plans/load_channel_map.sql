WITH cm_pairs AS (
  SELECT DISTINCT CASE WHEN o IS NULL OR o = '' OR o IN ('(空白)', '（空白）', '<空白>', '空白') THEN '' ELSE o END AS orig, m AS mapped
  FROM (SELECT regexp_replace(orig, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS o, nullif(regexp_replace(mapped, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') AS m FROM channel_map) WHERE m IS NOT NULL
)
SELECT orig, CASE WHEN count(DISTINCT mapped) = 1 THEN min(mapped) END AS mapped, count(DISTINCT mapped)::INTEGER AS n_targets,
       CASE WHEN count(DISTINCT mapped) = 1 THEN 'ok' ELSE 'conflict' END AS status
FROM cm_pairs GROUP BY orig
