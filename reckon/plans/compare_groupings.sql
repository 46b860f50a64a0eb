WITH cm_pairs AS (
  SELECT DISTINCT CASE WHEN o IS NULL OR o = '' OR o IN ('(空白)', '（空白）', '<空白>', '空白') THEN '' ELSE o END AS orig, m AS mapped
  FROM (SELECT regexp_replace(orig, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS o, nullif(regexp_replace(mapped, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') AS m FROM channel_map) WHERE m IS NOT NULL
), cmap AS (
  SELECT orig, min(mapped) AS mapped FROM cm_pairs GROUP BY orig HAVING count(DISTINCT mapped) = 1
),
d AS (SELECT p.*, coalesce(cmap.mapped, '(unmapped)') AS mapped FROM pos_detail p LEFT JOIN cmap ON coalesce(regexp_replace(p.channel, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') = cmap.orig),
c AS (
  SELECT count(DISTINCT (store_code, channel, category, product_code, product_name, period)) AS A,
    count(DISTINCT (store_code, channel, category, product_code, period)) AS B,
    count(DISTINCT (store_code, channel, product_code, period)) AS C,
    count(DISTINCT (store_code, product_code, period)) AS D,
    count(DISTINCT (store_code, mapped, category, product_code, product_name, period)) AS E,
    count(DISTINCT (store_code, mapped, category, product_code, period)) AS F
  FROM d
), u AS (
  SELECT 'A' AS plan, A AS rows, A AS a FROM c UNION ALL SELECT 'B', B, A FROM c UNION ALL SELECT 'C', C, A FROM c
  UNION ALL SELECT 'D', D, A FROM c UNION ALL SELECT 'E', E, A FROM c UNION ALL SELECT 'F', F, A FROM c
)
SELECT plan, rows::BIGINT AS rows, rows <= 1048576 AS fits, 1 - rows / a AS saving FROM u
