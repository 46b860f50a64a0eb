WITH p AS (SELECT category, product_name, count(*) AS rows, count(DISTINCT product_code) AS codes FROM wide_sheet GROUP BY ALL)
SELECT (SELECT count(*) FROM wide_sheet)::BIGINT AS wide_rows,
  (SELECT count(DISTINCT (store_code, channel, category, product_name)) FROM wide_sheet)::BIGINT AS coarse_keys,
  (SELECT count(*) FROM p WHERE codes > 1)::BIGINT AS merged_pairs,
  (SELECT coalesce(sum(rows), 0) FROM p WHERE codes > 1)::BIGINT AS merged_rows
