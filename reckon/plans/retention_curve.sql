WITH per AS (
  SELECT count(DISTINCT period) AS active, sum(coalesce(net, 0)) AS net FROM pos_detail GROUP BY store_code, channel, category, product_code, product_name
), k AS (
  SELECT *, CASE WHEN active = 1 THEN '1' WHEN active <= 3 THEN '2-3' WHEN active <= 6 THEN '4-6' WHEN active <= 12 THEN '7-12' ELSE '13+' END AS bucket
  FROM per WHERE active > 0
),
n AS (SELECT bucket, min(active) AS n FROM k GROUP BY bucket),
tot AS (SELECT count(*) AS keys, sum(net) AS net FROM k)
SELECT n.bucket, n.n::BIGINT AS n, (SELECT count(*) FROM k WHERE k.active >= n.n)::BIGINT AS keys_kept,
  (SELECT count(*) FROM k WHERE k.active >= n.n) / tot.keys AS key_share,
  CASE WHEN tot.net <> 0 THEN (SELECT sum(net) FROM k WHERE k.active >= n.n) / tot.net END AS net_share,
  (SELECT count(*) FROM k WHERE k.active >= n.n) <= 1048576 AS fits
FROM n, tot
