WITH p AS (
  SELECT period, count(*)::BIGINT AS rows, count(DISTINCT (store_code, channel, category, product_code, product_name))::BIGINT AS keys, count(DISTINCT date_raw)::BIGINT AS dates,
    count(DISTINCT spec)::BIGINT AS specs, count(DISTINCT system_name)::BIGINT AS system_names, count(DISTINCT store_name)::BIGINT AS store_names
  FROM pos_detail WHERE period IS NOT NULL GROUP BY period
), q AS (SELECT *, rows / keys AS rows_per_key FROM p),
m AS (SELECT (list_sort(list(rows_per_key)))[(count(*) // 2) + 1] AS m FROM q)
SELECT period, rows, keys, rows_per_key, dates, specs, system_names, store_names, rows_per_key > 1.8 * m.m AS flagged FROM q, m
