WITH p AS (
  SELECT period, count(*) / count(DISTINCT (store_code, channel, category, product_code, product_name)) AS rpk FROM pos_detail WHERE period IS NOT NULL GROUP BY period
), m AS (SELECT (list_sort(list(rpk)))[(count(*) // 2) + 1] AS m FROM p),
f AS (SELECT period FROM p, m WHERE rpk > 1.8 * m.m),
d AS (
  SELECT period, count(*)::BIGINT AS rows,
    count(DISTINCT (period, date_raw, store_name, store_code, city, company, channel, product_code, category, product_name, system_name, spec))::BIGINT AS tuples
  FROM pos_detail WHERE period IN (SELECT period FROM f) GROUP BY period
)
SELECT period, rows, tuples, tuples / rows AS ratio,
  CASE WHEN tuples / rows >= 0.95 THEN 'split_by_other_dims' WHEN tuples / rows <= 0.5 THEN 'transaction_level' ELSE 'mixed' END AS diagnosis
FROM d
