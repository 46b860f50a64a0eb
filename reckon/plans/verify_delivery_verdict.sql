WITH blanks AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160) || chr(12288) AS ws),
d AS (
  SELECT delivery_file, sheet_no, row_no,
         coalesce(trim(period, ws), '') AS period, coalesce(trim(store_code, ws), '') AS store_code,
         coalesce(trim(category, ws), '') AS category, coalesce(trim(product_name, ws), '') AS product_name,
         coalesce(qty, 0)::DECIMAL(28, 6) AS qty, coalesce(gross, 0)::DECIMAL(28, 6) AS gross,
         coalesce(net, 0)::DECIMAL(28, 6) AS net,
         coalesce(qty_dine_in, 0)::DECIMAL(28, 6) AS qty_i, coalesce(gross_dine_in, 0)::DECIMAL(28, 6) AS gross_i,
         coalesce(net_dine_in, 0)::DECIMAL(28, 6) AS net_i,
         coalesce(qty_delivery, 0)::DECIMAL(28, 6) AS qty_o, coalesce(gross_delivery, 0)::DECIMAL(28, 6) AS gross_o,
         coalesce(net_delivery, 0)::DECIMAL(28, 6) AS net_o
  FROM sku_delivery, blanks),
w AS (
  SELECT coalesce(trim(channel, ws), '') AS ch, wide_sheet.* FROM wide_sheet, blanks
  WHERE trim(category, ws) IN ('01咖啡饮品', '02非咖啡饮品')),
cells AS (
  SELECT ch, replace(right(col, 7), '_', '-') AS period, split_part(col, '_', 1) AS measure, v::DECIMAL(28, 6) AS v
  FROM (UNPIVOT w ON COLUMNS('^(qty|gross|net)_sum_') INTO NAME col VALUE v)),
months AS (SELECT strftime(m, '%Y-%m') AS period FROM generate_series(DATE '2022-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) t(m)),
sums AS (
  SELECT period, measure, sum(v) AS s_all, sum(v) FILTER (ch = '堂食') AS s_i, sum(v) FILTER (ch = '外卖') AS s_o
  FROM cells GROUP BY ALL),
delivered AS (
  SELECT period, 'qty' AS measure, sum(qty) AS d_all, sum(qty_i) AS d_i, sum(qty_o) AS d_o FROM d GROUP BY period
  UNION ALL SELECT period, 'gross', sum(gross), sum(gross_i), sum(gross_o) FROM d GROUP BY period
  UNION ALL SELECT period, 'net', sum(net), sum(net_i), sum(net_o) FROM d GROUP BY period),
gaps AS (
  SELECT abs(coalesce(s_all, 0) - coalesce(d_all, 0)) > 0.005 AS g_all,
         (abs(coalesce(s_i, 0) - coalesce(d_i, 0)) > 0.005)::INT + (abs(coalesce(s_o, 0) - coalesce(d_o, 0)) > 0.005)::INT AS g_ch
  FROM months CROSS JOIN (VALUES ('qty'), ('gross'), ('net')) m(measure)
  LEFT JOIN sums USING (period, measure) LEFT JOIN delivered USING (period, measure)),
ordered AS (
  SELECT row(period, store_code, category, product_name) AS k,
         lag(row(period, store_code, category, product_name)) OVER (PARTITION BY delivery_file ORDER BY sheet_no, row_no) AS b
  FROM d),
checks AS (
  SELECT 'month_totals' AS "check", true AS blocking, (SELECT count(*) FILTER (g_all) FROM gaps) AS failures
  UNION ALL SELECT 'channel_totals', true, (SELECT coalesce(sum(g_ch), 0) FROM gaps)
  UNION ALL SELECT 'extra_month', true, (SELECT count(DISTINCT period) FROM d WHERE period NOT IN (SELECT period FROM months))
  UNION ALL SELECT 'other_channel', true, (SELECT count(*) FROM w WHERE ch NOT IN ('堂食', '外卖'))
  UNION ALL SELECT 'channel_split', true, (SELECT count(*) FROM d WHERE abs(qty - qty_i - qty_o) > 0.005
                                           OR abs(gross - gross_i - gross_o) > 0.005 OR abs(net - net_i - net_o) > 0.005)
  UNION ALL SELECT 'stray_category', true, (SELECT count(*) FROM d WHERE category NOT IN ('01咖啡饮品', '02非咖啡饮品'))
  UNION ALL SELECT 'duplicate_key', true, (SELECT count(*) FROM ordered WHERE k = b)
  UNION ALL SELECT 'disorder', true, (SELECT count(*) FROM ordered WHERE k < b)
  UNION ALL SELECT 'missing_category', false,
    (SELECT count(*) FROM (VALUES ('01咖啡饮品'), ('02非咖啡饮品')) c(x) WHERE x NOT IN (SELECT category FROM d))
  UNION ALL SELECT 'blank_name', false, (SELECT count(*) FROM d WHERE product_name = '')
  UNION ALL SELECT 'negative_qty', false, (SELECT count(*) FROM d WHERE qty < 0)
  UNION ALL SELECT 'negative_gross', false, (SELECT count(*) FROM d WHERE gross < 0)
  UNION ALL SELECT 'negative_net', false, (SELECT count(*) FROM d WHERE net < 0)
  UNION ALL SELECT 'net_over_gross', false, (SELECT count(*) FROM d WHERE net - gross > 0.005)
  UNION ALL SELECT 'zero_qty_amount', false, (SELECT count(*) FROM d WHERE qty = 0 AND (abs(gross) > 0.005 OR abs(net) > 0.005))),
every AS (
  SELECT * FROM checks
  UNION ALL SELECT 'verdict', true, count(*) FILTER (blocking AND failures > 0) FROM checks)
SELECT "check", blocking, failures::BIGINT AS failures, failures = 0 AS ok,
       CASE WHEN "check" = 'blank_name' THEN (SELECT coalesce(sum(qty), 0)::DOUBLE FROM d WHERE product_name = '') END AS qty,
       CASE WHEN "check" = 'blank_name' THEN (SELECT coalesce(sum(gross), 0)::DOUBLE FROM d WHERE product_name = '') END AS gross,
       CASE WHEN "check" = 'blank_name' THEN (SELECT coalesce(sum(net), 0)::DOUBLE FROM d WHERE product_name = '') END AS net
FROM every
