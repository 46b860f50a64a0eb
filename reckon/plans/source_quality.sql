SELECT source_file, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE (nullif(regexp_replace(store_code, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL))::BIGINT AS blank_store_code, count(*) FILTER (WHERE (nullif(regexp_replace(channel, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL))::BIGINT AS blank_channel, count(*) FILTER (WHERE (nullif(regexp_replace(category, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL))::BIGINT AS blank_category, count(*) FILTER (WHERE (nullif(regexp_replace(product_code, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL))::BIGINT AS blank_product_code, count(*) FILTER (WHERE (nullif(regexp_replace(product_name, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') IS NULL))::BIGINT AS blank_product_name,
  count(*) FILTER (WHERE qty IS NULL)::BIGINT AS null_qty, count(*) FILTER (WHERE gross IS NULL)::BIGINT AS null_gross, count(*) FILTER (WHERE net IS NULL)::BIGINT AS null_net,
  count(*) FILTER (WHERE qty < 0)::BIGINT AS neg_qty, count(*) FILTER (WHERE gross < 0)::BIGINT AS neg_gross, count(*) FILTER (WHERE net < 0)::BIGINT AS neg_net
FROM pos_detail GROUP BY source_file
