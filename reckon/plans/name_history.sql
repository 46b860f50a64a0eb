SELECT product_code, product_name, system_name, min(period) AS first_period, max(period) AS last_period,
  count(DISTINCT period)::BIGINT AS months, count(*)::BIGINT AS rows, sum(coalesce(net, 0)) AS net
FROM pos_detail WHERE product_code IS NOT NULL GROUP BY ALL
