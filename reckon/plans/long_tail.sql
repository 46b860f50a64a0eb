WITH per AS (
  SELECT count(DISTINCT period) AS active, sum(coalesce(net, 0)) AS net FROM pos_detail GROUP BY store_code, channel, category, product_code, product_name
), k AS (
  SELECT *, CASE WHEN active = 1 THEN '1' WHEN active <= 3 THEN '2-3' WHEN active <= 6 THEN '4-6' WHEN active <= 12 THEN '7-12' ELSE '13+' END AS bucket
  FROM per WHERE active > 0
),
b AS (SELECT * FROM (VALUES ('1'), ('2-3'), ('4-6'), ('7-12'), ('13+')) t(bucket)),
h AS (SELECT bucket, count(*) AS keys, sum(net) AS net FROM k GROUP BY bucket),
j AS (SELECT b.bucket, coalesce(h.keys, 0)::BIGINT AS keys, coalesce(h.net, 0) AS net FROM b LEFT JOIN h USING (bucket))
SELECT bucket, keys, net, keys / sum(keys) OVER () AS key_share,
  CASE WHEN sum(net) OVER () <> 0 THEN net / sum(net) OVER () END AS net_share FROM j
