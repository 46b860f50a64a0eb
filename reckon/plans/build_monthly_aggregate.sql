WITH cm_pairs AS (
  SELECT DISTINCT CASE WHEN o IS NULL OR o = '' OR o IN ('(空白)', '（空白）', '<空白>', '空白') THEN '' ELSE o END AS orig, m AS mapped
  FROM (SELECT regexp_replace(orig, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS o, nullif(regexp_replace(mapped, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') AS m FROM channel_map) WHERE m IS NOT NULL
), cmap AS (
  SELECT orig, min(mapped) AS mapped FROM cm_pairs GROUP BY orig HAVING count(DISTINCT mapped) = 1
), pn AS (
  SELECT product_code, max({'p': period, 'v': product_name}) AS x FROM pos_detail
  WHERE product_code IS NOT NULL AND period IS NOT NULL AND (product_name IS NOT NULL AND NOT (length(regexp_replace(product_name, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) <= 1 OR regexp_full_match(regexp_replace(product_name, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[0-9]+(\.[0-9]+)?') OR regexp_replace(product_name, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') IN ('-', '--', 'null', 'NULL', 'N/A', '#N/A') OR contains(regexp_replace(product_name, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '测试') OR contains(lower(regexp_replace(product_name, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')), 'test'))) GROUP BY product_code
), sn AS (
  SELECT product_code, max({'p': period, 'v': system_name}) AS x FROM pos_detail
  WHERE product_code IS NOT NULL AND period IS NOT NULL AND (system_name IS NOT NULL AND NOT (length(regexp_replace(system_name, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) <= 1 OR regexp_full_match(regexp_replace(system_name, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[0-9]+(\.[0-9]+)?') OR regexp_replace(system_name, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') IN ('-', '--', 'null', 'NULL', 'N/A', '#N/A') OR contains(regexp_replace(system_name, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '测试') OR contains(lower(regexp_replace(system_name, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')), 'test'))) GROUP BY product_code
), codes AS (SELECT DISTINCT product_code FROM pos_detail WHERE product_code IS NOT NULL),
resolved AS (
  SELECT c.product_code, coalesce(pn.x.v, sn.x.v) AS name,
         CASE WHEN pn.x IS NOT NULL THEN 'product_name' WHEN sn.x IS NOT NULL THEN 'system_name' ELSE 'none' END AS source,
         coalesce(pn.x.p, sn.x.p) AS name_period
  FROM codes c LEFT JOIN pn USING (product_code) LEFT JOIN sn USING (product_code)
),
mapped AS (
  SELECT d.*, coalesce(cmap.mapped, d.channel) AS mch
  FROM pos_detail d LEFT JOIN cmap ON coalesce(regexp_replace(d.channel, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') = cmap.orig
)
SELECT m.store_code, m.mch AS channel, m.category, m.product_code, r.name AS product_name, m.period,
       sum(coalesce(qty, 0)) AS qty, sum(coalesce(gross, 0)) AS gross, sum(coalesce(net, 0)) AS net,
       count(*)::BIGINT AS detail_rows
FROM mapped m LEFT JOIN resolved r ON m.product_code = r.product_code
GROUP BY ALL
