WITH c AS (
  SELECT product_code, count(*) FILTER (WHERE product_name IS NULL) AS nr, count(*) FILTER (WHERE product_name IS NOT NULL) AS named,
         count(*) AS rows, sum(coalesce(net, 0)) AS net
  FROM pos_detail WHERE product_code IS NOT NULL GROUP BY product_code
)
SELECT count(*)::BIGINT AS codes, count(*) FILTER (WHERE nr > 0 AND named > 0)::BIGINT AS fillable,
  coalesce(sum(nr) FILTER (WHERE nr > 0 AND named > 0), 0)::BIGINT AS fillable_rows,
  count(*) FILTER (WHERE named = 0)::BIGINT AS orphans, coalesce(sum(rows) FILTER (WHERE named = 0), 0)::BIGINT AS orphan_rows,
  coalesce(sum(net) FILTER (WHERE named = 0), 0) AS orphan_net
FROM c
