WITH s AS (
  SELECT 'overall' AS scope, * FROM pos_detail UNION ALL SELECT source_file, * FROM pos_detail
)
SELECT scope, count(*)::BIGINT AS rows, count(DISTINCT store_code)::BIGINT AS stores, count(DISTINCT channel)::BIGINT AS channels,
  count(DISTINCT category)::BIGINT AS categories, count(DISTINCT product_code)::BIGINT AS codes, count(DISTINCT product_name)::BIGINT AS names,
  count(DISTINCT (store_code, channel, category, product_code, product_name))::BIGINT AS keys, count(DISTINCT (store_code, channel, category, product_code, product_name, period))::BIGINT AS key_months
FROM s GROUP BY scope
