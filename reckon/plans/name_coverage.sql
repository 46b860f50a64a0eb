WITH c AS (
  SELECT product_code, bool_or(NOT (nullif(regexp_replace(product_name, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL)) AS has_name, bool_or(NOT (nullif(regexp_replace(system_name, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL)) AS has_system,
         coalesce(bool_or((product_name IS NOT NULL AND NOT (length(regexp_replace(product_name, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) <= 1 OR regexp_full_match(regexp_replace(product_name, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[0-9]+(\.[0-9]+)?') OR regexp_replace(product_name, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') IN ('-', '--', 'null', 'NULL', 'N/A', '#N/A') OR contains(regexp_replace(product_name, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '测试') OR contains(lower(regexp_replace(product_name, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')), 'test')))), false) AS good, sum(coalesce(net, 0)) AS net
  FROM pos_detail WHERE product_code IS NOT NULL GROUP BY product_code
)
SELECT count(*)::BIGINT AS codes, count(*) FILTER (WHERE has_name)::BIGINT AS with_name, count(*) FILTER (WHERE has_system)::BIGINT AS with_system,
  count(*) FILTER (WHERE has_system AND NOT has_name)::BIGINT AS system_only,
  coalesce(sum(net) FILTER (WHERE has_system AND NOT has_name), 0) AS system_only_net,
  count(*) FILTER (WHERE NOT has_system AND NOT has_name)::BIGINT AS neither,
  coalesce(sum(net) FILTER (WHERE NOT has_system AND NOT has_name), 0) AS neither_net,
  count(*) FILTER (WHERE NOT good AND has_system)::BIGINT AS no_good_but_system
FROM c
