SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE (nullif(regexp_replace(product_name, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL))::BIGINT AS blank_names,
  count(*) FILTER (WHERE coalesce(qty, 0) < 0 OR coalesce(gross, 0) < 0 OR coalesce(net, 0) < 0)::BIGINT AS negative,
  count(*) FILTER (WHERE coalesce(qty, 0) = 0 AND coalesce(gross, 0) = 0 AND coalesce(net, 0) = 0)::BIGINT AS all_zero,
  count(*) FILTER (WHERE coalesce(net, 0) > coalesce(gross, 0))::BIGINT AS net_over_gross,
  count(*) FILTER (WHERE coalesce(qty, 0) = 0 AND (coalesce(gross, 0) <> 0 OR coalesce(net, 0) <> 0))::BIGINT AS zero_qty_amount
FROM pos_detail
