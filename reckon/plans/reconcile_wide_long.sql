WITH long AS (
  SELECT store_code, channel, category, product_code, product_name, x.period, x.qty, x.gross, x.net
  FROM (SELECT *, unnest([{'period': '2022-01', 'qty': qty_sum_2022_01, 'gross': gross_sum_2022_01, 'net': net_sum_2022_01}, {'period': '2022-02', 'qty': qty_sum_2022_02, 'gross': gross_sum_2022_02, 'net': net_sum_2022_02}, {'period': '2022-03', 'qty': qty_sum_2022_03, 'gross': gross_sum_2022_03, 'net': net_sum_2022_03}, {'period': '2022-04', 'qty': qty_sum_2022_04, 'gross': gross_sum_2022_04, 'net': net_sum_2022_04}, {'period': '2022-05', 'qty': qty_sum_2022_05, 'gross': gross_sum_2022_05, 'net': net_sum_2022_05}, {'period': '2022-06', 'qty': qty_sum_2022_06, 'gross': gross_sum_2022_06, 'net': net_sum_2022_06}, {'period': '2022-07', 'qty': qty_sum_2022_07, 'gross': gross_sum_2022_07, 'net': net_sum_2022_07}, {'period': '2022-08', 'qty': qty_sum_2022_08, 'gross': gross_sum_2022_08, 'net': net_sum_2022_08}, {'period': '2022-09', 'qty': qty_sum_2022_09, 'gross': gross_sum_2022_09, 'net': net_sum_2022_09}, {'period': '2022-10', 'qty': qty_sum_2022_10, 'gross': gross_sum_2022_10, 'net': net_sum_2022_10}, {'period': '2022-11', 'qty': qty_sum_2022_11, 'gross': gross_sum_2022_11, 'net': net_sum_2022_11}, {'period': '2022-12', 'qty': qty_sum_2022_12, 'gross': gross_sum_2022_12, 'net': net_sum_2022_12}, {'period': '2023-01', 'qty': qty_sum_2023_01, 'gross': gross_sum_2023_01, 'net': net_sum_2023_01}, {'period': '2023-02', 'qty': qty_sum_2023_02, 'gross': gross_sum_2023_02, 'net': net_sum_2023_02}, {'period': '2023-03', 'qty': qty_sum_2023_03, 'gross': gross_sum_2023_03, 'net': net_sum_2023_03}, {'period': '2023-04', 'qty': qty_sum_2023_04, 'gross': gross_sum_2023_04, 'net': net_sum_2023_04}, {'period': '2023-05', 'qty': qty_sum_2023_05, 'gross': gross_sum_2023_05, 'net': net_sum_2023_05}, {'period': '2023-06', 'qty': qty_sum_2023_06, 'gross': gross_sum_2023_06, 'net': net_sum_2023_06}, {'period': '2023-07', 'qty': qty_sum_2023_07, 'gross': gross_sum_2023_07, 'net': net_sum_2023_07}, {'period': '2023-08', 'qty': qty_sum_2023_08, 'gross': gross_sum_2023_08, 'net': net_sum_2023_08}, {'period': '2023-09', 'qty': qty_sum_2023_09, 'gross': gross_sum_2023_09, 'net': net_sum_2023_09}, {'period': '2023-10', 'qty': qty_sum_2023_10, 'gross': gross_sum_2023_10, 'net': net_sum_2023_10}, {'period': '2023-11', 'qty': qty_sum_2023_11, 'gross': gross_sum_2023_11, 'net': net_sum_2023_11}, {'period': '2023-12', 'qty': qty_sum_2023_12, 'gross': gross_sum_2023_12, 'net': net_sum_2023_12}, {'period': '2024-01', 'qty': qty_sum_2024_01, 'gross': gross_sum_2024_01, 'net': net_sum_2024_01}, {'period': '2024-02', 'qty': qty_sum_2024_02, 'gross': gross_sum_2024_02, 'net': net_sum_2024_02}, {'period': '2024-03', 'qty': qty_sum_2024_03, 'gross': gross_sum_2024_03, 'net': net_sum_2024_03}, {'period': '2024-04', 'qty': qty_sum_2024_04, 'gross': gross_sum_2024_04, 'net': net_sum_2024_04}, {'period': '2024-05', 'qty': qty_sum_2024_05, 'gross': gross_sum_2024_05, 'net': net_sum_2024_05}, {'period': '2024-06', 'qty': qty_sum_2024_06, 'gross': gross_sum_2024_06, 'net': net_sum_2024_06}, {'period': '2024-07', 'qty': qty_sum_2024_07, 'gross': gross_sum_2024_07, 'net': net_sum_2024_07}, {'period': '2024-08', 'qty': qty_sum_2024_08, 'gross': gross_sum_2024_08, 'net': net_sum_2024_08}, {'period': '2024-09', 'qty': qty_sum_2024_09, 'gross': gross_sum_2024_09, 'net': net_sum_2024_09}, {'period': '2024-10', 'qty': qty_sum_2024_10, 'gross': gross_sum_2024_10, 'net': net_sum_2024_10}, {'period': '2024-11', 'qty': qty_sum_2024_11, 'gross': gross_sum_2024_11, 'net': net_sum_2024_11}, {'period': '2024-12', 'qty': qty_sum_2024_12, 'gross': gross_sum_2024_12, 'net': net_sum_2024_12}, {'period': '2025-01', 'qty': qty_sum_2025_01, 'gross': gross_sum_2025_01, 'net': net_sum_2025_01}, {'period': '2025-02', 'qty': qty_sum_2025_02, 'gross': gross_sum_2025_02, 'net': net_sum_2025_02}, {'period': '2025-03', 'qty': qty_sum_2025_03, 'gross': gross_sum_2025_03, 'net': net_sum_2025_03}, {'period': '2025-04', 'qty': qty_sum_2025_04, 'gross': gross_sum_2025_04, 'net': net_sum_2025_04}, {'period': '2025-05', 'qty': qty_sum_2025_05, 'gross': gross_sum_2025_05, 'net': net_sum_2025_05}, {'period': '2025-06', 'qty': qty_sum_2025_06, 'gross': gross_sum_2025_06, 'net': net_sum_2025_06}]) AS x FROM wide_sheet)
  WHERE x.qty IS NOT NULL OR x.gross IS NOT NULL OR x.net IS NOT NULL
), sku AS (
  SELECT period, store_code, category, product_name,
    sum(coalesce(qty, 0)) AS qty, sum(coalesce(gross, 0)) AS gross, sum(coalesce(net, 0)) AS net,
    coalesce(sum(coalesce(qty, 0)) FILTER (WHERE channel = '堂食'), 0) AS qty_dine_in,
    coalesce(sum(coalesce(gross, 0)) FILTER (WHERE channel = '堂食'), 0) AS gross_dine_in,
    coalesce(sum(coalesce(net, 0)) FILTER (WHERE channel = '堂食'), 0) AS net_dine_in,
    coalesce(sum(coalesce(qty, 0)) FILTER (WHERE channel = '外卖'), 0) AS qty_delivery,
    coalesce(sum(coalesce(gross, 0)) FILTER (WHERE channel = '外卖'), 0) AS gross_delivery,
    coalesce(sum(coalesce(net, 0)) FILTER (WHERE channel = '外卖'), 0) AS net_delivery
  FROM long WHERE category IN ('01咖啡饮品', '02非咖啡饮品') GROUP BY ALL
),
w AS (SELECT unnest([{'period': '2022-01', 'qty': coalesce(sum(qty_sum_2022_01), 0), 'gross': coalesce(sum(gross_sum_2022_01), 0), 'net': coalesce(sum(net_sum_2022_01), 0)}, {'period': '2022-02', 'qty': coalesce(sum(qty_sum_2022_02), 0), 'gross': coalesce(sum(gross_sum_2022_02), 0), 'net': coalesce(sum(net_sum_2022_02), 0)}, {'period': '2022-03', 'qty': coalesce(sum(qty_sum_2022_03), 0), 'gross': coalesce(sum(gross_sum_2022_03), 0), 'net': coalesce(sum(net_sum_2022_03), 0)}, {'period': '2022-04', 'qty': coalesce(sum(qty_sum_2022_04), 0), 'gross': coalesce(sum(gross_sum_2022_04), 0), 'net': coalesce(sum(net_sum_2022_04), 0)}, {'period': '2022-05', 'qty': coalesce(sum(qty_sum_2022_05), 0), 'gross': coalesce(sum(gross_sum_2022_05), 0), 'net': coalesce(sum(net_sum_2022_05), 0)}, {'period': '2022-06', 'qty': coalesce(sum(qty_sum_2022_06), 0), 'gross': coalesce(sum(gross_sum_2022_06), 0), 'net': coalesce(sum(net_sum_2022_06), 0)}, {'period': '2022-07', 'qty': coalesce(sum(qty_sum_2022_07), 0), 'gross': coalesce(sum(gross_sum_2022_07), 0), 'net': coalesce(sum(net_sum_2022_07), 0)}, {'period': '2022-08', 'qty': coalesce(sum(qty_sum_2022_08), 0), 'gross': coalesce(sum(gross_sum_2022_08), 0), 'net': coalesce(sum(net_sum_2022_08), 0)}, {'period': '2022-09', 'qty': coalesce(sum(qty_sum_2022_09), 0), 'gross': coalesce(sum(gross_sum_2022_09), 0), 'net': coalesce(sum(net_sum_2022_09), 0)}, {'period': '2022-10', 'qty': coalesce(sum(qty_sum_2022_10), 0), 'gross': coalesce(sum(gross_sum_2022_10), 0), 'net': coalesce(sum(net_sum_2022_10), 0)}, {'period': '2022-11', 'qty': coalesce(sum(qty_sum_2022_11), 0), 'gross': coalesce(sum(gross_sum_2022_11), 0), 'net': coalesce(sum(net_sum_2022_11), 0)}, {'period': '2022-12', 'qty': coalesce(sum(qty_sum_2022_12), 0), 'gross': coalesce(sum(gross_sum_2022_12), 0), 'net': coalesce(sum(net_sum_2022_12), 0)}, {'period': '2023-01', 'qty': coalesce(sum(qty_sum_2023_01), 0), 'gross': coalesce(sum(gross_sum_2023_01), 0), 'net': coalesce(sum(net_sum_2023_01), 0)}, {'period': '2023-02', 'qty': coalesce(sum(qty_sum_2023_02), 0), 'gross': coalesce(sum(gross_sum_2023_02), 0), 'net': coalesce(sum(net_sum_2023_02), 0)}, {'period': '2023-03', 'qty': coalesce(sum(qty_sum_2023_03), 0), 'gross': coalesce(sum(gross_sum_2023_03), 0), 'net': coalesce(sum(net_sum_2023_03), 0)}, {'period': '2023-04', 'qty': coalesce(sum(qty_sum_2023_04), 0), 'gross': coalesce(sum(gross_sum_2023_04), 0), 'net': coalesce(sum(net_sum_2023_04), 0)}, {'period': '2023-05', 'qty': coalesce(sum(qty_sum_2023_05), 0), 'gross': coalesce(sum(gross_sum_2023_05), 0), 'net': coalesce(sum(net_sum_2023_05), 0)}, {'period': '2023-06', 'qty': coalesce(sum(qty_sum_2023_06), 0), 'gross': coalesce(sum(gross_sum_2023_06), 0), 'net': coalesce(sum(net_sum_2023_06), 0)}, {'period': '2023-07', 'qty': coalesce(sum(qty_sum_2023_07), 0), 'gross': coalesce(sum(gross_sum_2023_07), 0), 'net': coalesce(sum(net_sum_2023_07), 0)}, {'period': '2023-08', 'qty': coalesce(sum(qty_sum_2023_08), 0), 'gross': coalesce(sum(gross_sum_2023_08), 0), 'net': coalesce(sum(net_sum_2023_08), 0)}, {'period': '2023-09', 'qty': coalesce(sum(qty_sum_2023_09), 0), 'gross': coalesce(sum(gross_sum_2023_09), 0), 'net': coalesce(sum(net_sum_2023_09), 0)}, {'period': '2023-10', 'qty': coalesce(sum(qty_sum_2023_10), 0), 'gross': coalesce(sum(gross_sum_2023_10), 0), 'net': coalesce(sum(net_sum_2023_10), 0)}, {'period': '2023-11', 'qty': coalesce(sum(qty_sum_2023_11), 0), 'gross': coalesce(sum(gross_sum_2023_11), 0), 'net': coalesce(sum(net_sum_2023_11), 0)}, {'period': '2023-12', 'qty': coalesce(sum(qty_sum_2023_12), 0), 'gross': coalesce(sum(gross_sum_2023_12), 0), 'net': coalesce(sum(net_sum_2023_12), 0)}, {'period': '2024-01', 'qty': coalesce(sum(qty_sum_2024_01), 0), 'gross': coalesce(sum(gross_sum_2024_01), 0), 'net': coalesce(sum(net_sum_2024_01), 0)}, {'period': '2024-02', 'qty': coalesce(sum(qty_sum_2024_02), 0), 'gross': coalesce(sum(gross_sum_2024_02), 0), 'net': coalesce(sum(net_sum_2024_02), 0)}, {'period': '2024-03', 'qty': coalesce(sum(qty_sum_2024_03), 0), 'gross': coalesce(sum(gross_sum_2024_03), 0), 'net': coalesce(sum(net_sum_2024_03), 0)}, {'period': '2024-04', 'qty': coalesce(sum(qty_sum_2024_04), 0), 'gross': coalesce(sum(gross_sum_2024_04), 0), 'net': coalesce(sum(net_sum_2024_04), 0)}, {'period': '2024-05', 'qty': coalesce(sum(qty_sum_2024_05), 0), 'gross': coalesce(sum(gross_sum_2024_05), 0), 'net': coalesce(sum(net_sum_2024_05), 0)}, {'period': '2024-06', 'qty': coalesce(sum(qty_sum_2024_06), 0), 'gross': coalesce(sum(gross_sum_2024_06), 0), 'net': coalesce(sum(net_sum_2024_06), 0)}, {'period': '2024-07', 'qty': coalesce(sum(qty_sum_2024_07), 0), 'gross': coalesce(sum(gross_sum_2024_07), 0), 'net': coalesce(sum(net_sum_2024_07), 0)}, {'period': '2024-08', 'qty': coalesce(sum(qty_sum_2024_08), 0), 'gross': coalesce(sum(gross_sum_2024_08), 0), 'net': coalesce(sum(net_sum_2024_08), 0)}, {'period': '2024-09', 'qty': coalesce(sum(qty_sum_2024_09), 0), 'gross': coalesce(sum(gross_sum_2024_09), 0), 'net': coalesce(sum(net_sum_2024_09), 0)}, {'period': '2024-10', 'qty': coalesce(sum(qty_sum_2024_10), 0), 'gross': coalesce(sum(gross_sum_2024_10), 0), 'net': coalesce(sum(net_sum_2024_10), 0)}, {'period': '2024-11', 'qty': coalesce(sum(qty_sum_2024_11), 0), 'gross': coalesce(sum(gross_sum_2024_11), 0), 'net': coalesce(sum(net_sum_2024_11), 0)}, {'period': '2024-12', 'qty': coalesce(sum(qty_sum_2024_12), 0), 'gross': coalesce(sum(gross_sum_2024_12), 0), 'net': coalesce(sum(net_sum_2024_12), 0)}, {'period': '2025-01', 'qty': coalesce(sum(qty_sum_2025_01), 0), 'gross': coalesce(sum(gross_sum_2025_01), 0), 'net': coalesce(sum(net_sum_2025_01), 0)}, {'period': '2025-02', 'qty': coalesce(sum(qty_sum_2025_02), 0), 'gross': coalesce(sum(gross_sum_2025_02), 0), 'net': coalesce(sum(net_sum_2025_02), 0)}, {'period': '2025-03', 'qty': coalesce(sum(qty_sum_2025_03), 0), 'gross': coalesce(sum(gross_sum_2025_03), 0), 'net': coalesce(sum(net_sum_2025_03), 0)}, {'period': '2025-04', 'qty': coalesce(sum(qty_sum_2025_04), 0), 'gross': coalesce(sum(gross_sum_2025_04), 0), 'net': coalesce(sum(net_sum_2025_04), 0)}, {'period': '2025-05', 'qty': coalesce(sum(qty_sum_2025_05), 0), 'gross': coalesce(sum(gross_sum_2025_05), 0), 'net': coalesce(sum(net_sum_2025_05), 0)}, {'period': '2025-06', 'qty': coalesce(sum(qty_sum_2025_06), 0), 'gross': coalesce(sum(gross_sum_2025_06), 0), 'net': coalesce(sum(net_sum_2025_06), 0)}]) AS x FROM wide_sheet WHERE category IN ('01咖啡饮品', '02非咖啡饮品')),
wl AS (
  SELECT x.period, 'qty' AS measure, x.qty AS wide_total FROM w UNION ALL SELECT x.period, 'gross', x.gross FROM w
  UNION ALL SELECT x.period, 'net', x.net FROM w
), lt AS (SELECT period, sum(qty) AS qty, sum(gross) AS gross, sum(net) AS net FROM sku GROUP BY period),
ll AS (SELECT period, 'qty' AS measure, qty AS long_total FROM lt UNION ALL SELECT period, 'gross', gross FROM lt UNION ALL SELECT period, 'net', net FROM lt)
SELECT wl.period, wl.measure, wl.wide_total, coalesce(ll.long_total, 0) AS long_total, wl.wide_total - coalesce(ll.long_total, 0) AS diff,
  abs(wl.wide_total - coalesce(ll.long_total, 0)) <= 0.005 AS ok
FROM wl LEFT JOIN ll USING (period, measure)
