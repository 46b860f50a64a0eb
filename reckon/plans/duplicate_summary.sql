WITH a AS (SELECT count(*) AS c, any_value(net) AS net FROM pos_detail GROUP BY period, date_raw, store_name, store_code, city, company, channel, product_code, category, product_name, system_name, spec, qty, gross, net, discount),
b AS (SELECT count(*) AS c, any_value(net) AS net FROM pos_detail GROUP BY store_code, channel, category, product_code, product_name, period, qty, gross, net)
SELECT 'all_but_file' AS preset, count(*)::BIGINT AS groups, coalesce(sum(c - 1), 0)::BIGINT AS excess_rows, coalesce(sum((c - 1) * coalesce(net, 0)), 0) AS excess_net FROM a WHERE c > 1
UNION ALL
SELECT 'key_period_measures', count(*)::BIGINT, coalesce(sum(c - 1), 0)::BIGINT, coalesce(sum((c - 1) * coalesce(net, 0)), 0) FROM b WHERE c > 1
