WITH g AS (SELECT count(*) AS c, any_value(qty) AS qty, any_value(gross) AS gross, any_value(net) AS net FROM pos_detail GROUP BY period, date_raw, store_name, store_code, city, company, channel, product_code, category, product_name, system_name, spec, qty, gross, net, discount)
SELECT coalesce(sum(c - 1), 0)::BIGINT AS rows_removed, coalesce(sum((c - 1) * coalesce(qty, 0)), 0) AS qty_removed,
  coalesce(sum((c - 1) * coalesce(gross, 0)), 0) AS gross_removed, coalesce(sum((c - 1) * coalesce(net, 0)), 0) AS net_removed FROM g
