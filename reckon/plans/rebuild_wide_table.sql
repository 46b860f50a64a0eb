WITH long AS (
  SELECT store_code, channel, category, product_code, product_name, x.period, x.qty, x.gross, x.net
  FROM (SELECT *, unnest([{'period': '2022-01', 'qty': qty_sum_2022_01, 'gross': gross_sum_2022_01, 'net': net_sum_2022_01}, {'period': '2022-02', 'qty': qty_sum_2022_02, 'gross': gross_sum_2022_02, 'net': net_sum_2022_02}, {'period': '2022-03', 'qty': qty_sum_2022_03, 'gross': gross_sum_2022_03, 'net': net_sum_2022_03}, {'period': '2022-04', 'qty': qty_sum_2022_04, 'gross': gross_sum_2022_04, 'net': net_sum_2022_04}, {'period': '2022-05', 'qty': qty_sum_2022_05, 'gross': gross_sum_2022_05, 'net': net_sum_2022_05}, {'period': '2022-06', 'qty': qty_sum_2022_06, 'gross': gross_sum_2022_06, 'net': net_sum_2022_06}, {'period': '2022-07', 'qty': qty_sum_2022_07, 'gross': gross_sum_2022_07, 'net': net_sum_2022_07}, {'period': '2022-08', 'qty': qty_sum_2022_08, 'gross': gross_sum_2022_08, 'net': net_sum_2022_08}, {'period': '2022-09', 'qty': qty_sum_2022_09, 'gross': gross_sum_2022_09, 'net': net_sum_2022_09}, {'period': '2022-10', 'qty': qty_sum_2022_10, 'gross': gross_sum_2022_10, 'net': net_sum_2022_10}, {'period': '2022-11', 'qty': qty_sum_2022_11, 'gross': gross_sum_2022_11, 'net': net_sum_2022_11}, {'period': '2022-12', 'qty': qty_sum_2022_12, 'gross': gross_sum_2022_12, 'net': net_sum_2022_12}, {'period': '2023-01', 'qty': qty_sum_2023_01, 'gross': gross_sum_2023_01, 'net': net_sum_2023_01}, {'period': '2023-02', 'qty': qty_sum_2023_02, 'gross': gross_sum_2023_02, 'net': net_sum_2023_02}, {'period': '2023-03', 'qty': qty_sum_2023_03, 'gross': gross_sum_2023_03, 'net': net_sum_2023_03}, {'period': '2023-04', 'qty': qty_sum_2023_04, 'gross': gross_sum_2023_04, 'net': net_sum_2023_04}, {'period': '2023-05', 'qty': qty_sum_2023_05, 'gross': gross_sum_2023_05, 'net': net_sum_2023_05}, {'period': '2023-06', 'qty': qty_sum_2023_06, 'gross': gross_sum_2023_06, 'net': net_sum_2023_06}, {'period': '2023-07', 'qty': qty_sum_2023_07, 'gross': gross_sum_2023_07, 'net': net_sum_2023_07}, {'period': '2023-08', 'qty': qty_sum_2023_08, 'gross': gross_sum_2023_08, 'net': net_sum_2023_08}, {'period': '2023-09', 'qty': qty_sum_2023_09, 'gross': gross_sum_2023_09, 'net': net_sum_2023_09}, {'period': '2023-10', 'qty': qty_sum_2023_10, 'gross': gross_sum_2023_10, 'net': net_sum_2023_10}, {'period': '2023-11', 'qty': qty_sum_2023_11, 'gross': gross_sum_2023_11, 'net': net_sum_2023_11}, {'period': '2023-12', 'qty': qty_sum_2023_12, 'gross': gross_sum_2023_12, 'net': net_sum_2023_12}, {'period': '2024-01', 'qty': qty_sum_2024_01, 'gross': gross_sum_2024_01, 'net': net_sum_2024_01}, {'period': '2024-02', 'qty': qty_sum_2024_02, 'gross': gross_sum_2024_02, 'net': net_sum_2024_02}, {'period': '2024-03', 'qty': qty_sum_2024_03, 'gross': gross_sum_2024_03, 'net': net_sum_2024_03}, {'period': '2024-04', 'qty': qty_sum_2024_04, 'gross': gross_sum_2024_04, 'net': net_sum_2024_04}, {'period': '2024-05', 'qty': qty_sum_2024_05, 'gross': gross_sum_2024_05, 'net': net_sum_2024_05}, {'period': '2024-06', 'qty': qty_sum_2024_06, 'gross': gross_sum_2024_06, 'net': net_sum_2024_06}, {'period': '2024-07', 'qty': qty_sum_2024_07, 'gross': gross_sum_2024_07, 'net': net_sum_2024_07}, {'period': '2024-08', 'qty': qty_sum_2024_08, 'gross': gross_sum_2024_08, 'net': net_sum_2024_08}, {'period': '2024-09', 'qty': qty_sum_2024_09, 'gross': gross_sum_2024_09, 'net': net_sum_2024_09}, {'period': '2024-10', 'qty': qty_sum_2024_10, 'gross': gross_sum_2024_10, 'net': net_sum_2024_10}, {'period': '2024-11', 'qty': qty_sum_2024_11, 'gross': gross_sum_2024_11, 'net': net_sum_2024_11}, {'period': '2024-12', 'qty': qty_sum_2024_12, 'gross': gross_sum_2024_12, 'net': net_sum_2024_12}, {'period': '2025-01', 'qty': qty_sum_2025_01, 'gross': gross_sum_2025_01, 'net': net_sum_2025_01}, {'period': '2025-02', 'qty': qty_sum_2025_02, 'gross': gross_sum_2025_02, 'net': net_sum_2025_02}, {'period': '2025-03', 'qty': qty_sum_2025_03, 'gross': gross_sum_2025_03, 'net': net_sum_2025_03}, {'period': '2025-04', 'qty': qty_sum_2025_04, 'gross': gross_sum_2025_04, 'net': net_sum_2025_04}, {'period': '2025-05', 'qty': qty_sum_2025_05, 'gross': gross_sum_2025_05, 'net': net_sum_2025_05}, {'period': '2025-06', 'qty': qty_sum_2025_06, 'gross': gross_sum_2025_06, 'net': net_sum_2025_06}]) AS x FROM wide_sheet)
  WHERE x.qty IS NOT NULL OR x.gross IS NOT NULL OR x.net IS NOT NULL
)
SELECT store_code, channel, category, product_code, product_name,
  CASE WHEN count(*) FILTER (WHERE period = '2022-01') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2022-01'), 0) END AS qty_sum_2022_01,
  CASE WHEN count(*) FILTER (WHERE period = '2022-02') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2022-02'), 0) END AS qty_sum_2022_02,
  CASE WHEN count(*) FILTER (WHERE period = '2022-03') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2022-03'), 0) END AS qty_sum_2022_03,
  CASE WHEN count(*) FILTER (WHERE period = '2022-04') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2022-04'), 0) END AS qty_sum_2022_04,
  CASE WHEN count(*) FILTER (WHERE period = '2022-05') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2022-05'), 0) END AS qty_sum_2022_05,
  CASE WHEN count(*) FILTER (WHERE period = '2022-06') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2022-06'), 0) END AS qty_sum_2022_06,
  CASE WHEN count(*) FILTER (WHERE period = '2022-07') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2022-07'), 0) END AS qty_sum_2022_07,
  CASE WHEN count(*) FILTER (WHERE period = '2022-08') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2022-08'), 0) END AS qty_sum_2022_08,
  CASE WHEN count(*) FILTER (WHERE period = '2022-09') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2022-09'), 0) END AS qty_sum_2022_09,
  CASE WHEN count(*) FILTER (WHERE period = '2022-10') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2022-10'), 0) END AS qty_sum_2022_10,
  CASE WHEN count(*) FILTER (WHERE period = '2022-11') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2022-11'), 0) END AS qty_sum_2022_11,
  CASE WHEN count(*) FILTER (WHERE period = '2022-12') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2022-12'), 0) END AS qty_sum_2022_12,
  CASE WHEN count(*) FILTER (WHERE period = '2023-01') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2023-01'), 0) END AS qty_sum_2023_01,
  CASE WHEN count(*) FILTER (WHERE period = '2023-02') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2023-02'), 0) END AS qty_sum_2023_02,
  CASE WHEN count(*) FILTER (WHERE period = '2023-03') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2023-03'), 0) END AS qty_sum_2023_03,
  CASE WHEN count(*) FILTER (WHERE period = '2023-04') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2023-04'), 0) END AS qty_sum_2023_04,
  CASE WHEN count(*) FILTER (WHERE period = '2023-05') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2023-05'), 0) END AS qty_sum_2023_05,
  CASE WHEN count(*) FILTER (WHERE period = '2023-06') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2023-06'), 0) END AS qty_sum_2023_06,
  CASE WHEN count(*) FILTER (WHERE period = '2023-07') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2023-07'), 0) END AS qty_sum_2023_07,
  CASE WHEN count(*) FILTER (WHERE period = '2023-08') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2023-08'), 0) END AS qty_sum_2023_08,
  CASE WHEN count(*) FILTER (WHERE period = '2023-09') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2023-09'), 0) END AS qty_sum_2023_09,
  CASE WHEN count(*) FILTER (WHERE period = '2023-10') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2023-10'), 0) END AS qty_sum_2023_10,
  CASE WHEN count(*) FILTER (WHERE period = '2023-11') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2023-11'), 0) END AS qty_sum_2023_11,
  CASE WHEN count(*) FILTER (WHERE period = '2023-12') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2023-12'), 0) END AS qty_sum_2023_12,
  CASE WHEN count(*) FILTER (WHERE period = '2024-01') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2024-01'), 0) END AS qty_sum_2024_01,
  CASE WHEN count(*) FILTER (WHERE period = '2024-02') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2024-02'), 0) END AS qty_sum_2024_02,
  CASE WHEN count(*) FILTER (WHERE period = '2024-03') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2024-03'), 0) END AS qty_sum_2024_03,
  CASE WHEN count(*) FILTER (WHERE period = '2024-04') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2024-04'), 0) END AS qty_sum_2024_04,
  CASE WHEN count(*) FILTER (WHERE period = '2024-05') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2024-05'), 0) END AS qty_sum_2024_05,
  CASE WHEN count(*) FILTER (WHERE period = '2024-06') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2024-06'), 0) END AS qty_sum_2024_06,
  CASE WHEN count(*) FILTER (WHERE period = '2024-07') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2024-07'), 0) END AS qty_sum_2024_07,
  CASE WHEN count(*) FILTER (WHERE period = '2024-08') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2024-08'), 0) END AS qty_sum_2024_08,
  CASE WHEN count(*) FILTER (WHERE period = '2024-09') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2024-09'), 0) END AS qty_sum_2024_09,
  CASE WHEN count(*) FILTER (WHERE period = '2024-10') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2024-10'), 0) END AS qty_sum_2024_10,
  CASE WHEN count(*) FILTER (WHERE period = '2024-11') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2024-11'), 0) END AS qty_sum_2024_11,
  CASE WHEN count(*) FILTER (WHERE period = '2024-12') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2024-12'), 0) END AS qty_sum_2024_12,
  CASE WHEN count(*) FILTER (WHERE period = '2025-01') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2025-01'), 0) END AS qty_sum_2025_01,
  CASE WHEN count(*) FILTER (WHERE period = '2025-02') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2025-02'), 0) END AS qty_sum_2025_02,
  CASE WHEN count(*) FILTER (WHERE period = '2025-03') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2025-03'), 0) END AS qty_sum_2025_03,
  CASE WHEN count(*) FILTER (WHERE period = '2025-04') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2025-04'), 0) END AS qty_sum_2025_04,
  CASE WHEN count(*) FILTER (WHERE period = '2025-05') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2025-05'), 0) END AS qty_sum_2025_05,
  CASE WHEN count(*) FILTER (WHERE period = '2025-06') > 0 THEN coalesce(sum(qty) FILTER (WHERE period = '2025-06'), 0) END AS qty_sum_2025_06,
  CASE WHEN count(*) FILTER (WHERE period = '2022-01') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2022-01'), 0) END AS gross_sum_2022_01,
  CASE WHEN count(*) FILTER (WHERE period = '2022-02') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2022-02'), 0) END AS gross_sum_2022_02,
  CASE WHEN count(*) FILTER (WHERE period = '2022-03') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2022-03'), 0) END AS gross_sum_2022_03,
  CASE WHEN count(*) FILTER (WHERE period = '2022-04') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2022-04'), 0) END AS gross_sum_2022_04,
  CASE WHEN count(*) FILTER (WHERE period = '2022-05') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2022-05'), 0) END AS gross_sum_2022_05,
  CASE WHEN count(*) FILTER (WHERE period = '2022-06') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2022-06'), 0) END AS gross_sum_2022_06,
  CASE WHEN count(*) FILTER (WHERE period = '2022-07') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2022-07'), 0) END AS gross_sum_2022_07,
  CASE WHEN count(*) FILTER (WHERE period = '2022-08') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2022-08'), 0) END AS gross_sum_2022_08,
  CASE WHEN count(*) FILTER (WHERE period = '2022-09') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2022-09'), 0) END AS gross_sum_2022_09,
  CASE WHEN count(*) FILTER (WHERE period = '2022-10') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2022-10'), 0) END AS gross_sum_2022_10,
  CASE WHEN count(*) FILTER (WHERE period = '2022-11') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2022-11'), 0) END AS gross_sum_2022_11,
  CASE WHEN count(*) FILTER (WHERE period = '2022-12') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2022-12'), 0) END AS gross_sum_2022_12,
  CASE WHEN count(*) FILTER (WHERE period = '2023-01') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2023-01'), 0) END AS gross_sum_2023_01,
  CASE WHEN count(*) FILTER (WHERE period = '2023-02') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2023-02'), 0) END AS gross_sum_2023_02,
  CASE WHEN count(*) FILTER (WHERE period = '2023-03') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2023-03'), 0) END AS gross_sum_2023_03,
  CASE WHEN count(*) FILTER (WHERE period = '2023-04') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2023-04'), 0) END AS gross_sum_2023_04,
  CASE WHEN count(*) FILTER (WHERE period = '2023-05') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2023-05'), 0) END AS gross_sum_2023_05,
  CASE WHEN count(*) FILTER (WHERE period = '2023-06') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2023-06'), 0) END AS gross_sum_2023_06,
  CASE WHEN count(*) FILTER (WHERE period = '2023-07') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2023-07'), 0) END AS gross_sum_2023_07,
  CASE WHEN count(*) FILTER (WHERE period = '2023-08') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2023-08'), 0) END AS gross_sum_2023_08,
  CASE WHEN count(*) FILTER (WHERE period = '2023-09') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2023-09'), 0) END AS gross_sum_2023_09,
  CASE WHEN count(*) FILTER (WHERE period = '2023-10') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2023-10'), 0) END AS gross_sum_2023_10,
  CASE WHEN count(*) FILTER (WHERE period = '2023-11') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2023-11'), 0) END AS gross_sum_2023_11,
  CASE WHEN count(*) FILTER (WHERE period = '2023-12') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2023-12'), 0) END AS gross_sum_2023_12,
  CASE WHEN count(*) FILTER (WHERE period = '2024-01') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2024-01'), 0) END AS gross_sum_2024_01,
  CASE WHEN count(*) FILTER (WHERE period = '2024-02') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2024-02'), 0) END AS gross_sum_2024_02,
  CASE WHEN count(*) FILTER (WHERE period = '2024-03') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2024-03'), 0) END AS gross_sum_2024_03,
  CASE WHEN count(*) FILTER (WHERE period = '2024-04') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2024-04'), 0) END AS gross_sum_2024_04,
  CASE WHEN count(*) FILTER (WHERE period = '2024-05') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2024-05'), 0) END AS gross_sum_2024_05,
  CASE WHEN count(*) FILTER (WHERE period = '2024-06') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2024-06'), 0) END AS gross_sum_2024_06,
  CASE WHEN count(*) FILTER (WHERE period = '2024-07') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2024-07'), 0) END AS gross_sum_2024_07,
  CASE WHEN count(*) FILTER (WHERE period = '2024-08') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2024-08'), 0) END AS gross_sum_2024_08,
  CASE WHEN count(*) FILTER (WHERE period = '2024-09') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2024-09'), 0) END AS gross_sum_2024_09,
  CASE WHEN count(*) FILTER (WHERE period = '2024-10') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2024-10'), 0) END AS gross_sum_2024_10,
  CASE WHEN count(*) FILTER (WHERE period = '2024-11') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2024-11'), 0) END AS gross_sum_2024_11,
  CASE WHEN count(*) FILTER (WHERE period = '2024-12') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2024-12'), 0) END AS gross_sum_2024_12,
  CASE WHEN count(*) FILTER (WHERE period = '2025-01') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2025-01'), 0) END AS gross_sum_2025_01,
  CASE WHEN count(*) FILTER (WHERE period = '2025-02') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2025-02'), 0) END AS gross_sum_2025_02,
  CASE WHEN count(*) FILTER (WHERE period = '2025-03') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2025-03'), 0) END AS gross_sum_2025_03,
  CASE WHEN count(*) FILTER (WHERE period = '2025-04') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2025-04'), 0) END AS gross_sum_2025_04,
  CASE WHEN count(*) FILTER (WHERE period = '2025-05') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2025-05'), 0) END AS gross_sum_2025_05,
  CASE WHEN count(*) FILTER (WHERE period = '2025-06') > 0 THEN coalesce(sum(gross) FILTER (WHERE period = '2025-06'), 0) END AS gross_sum_2025_06,
  CASE WHEN count(*) FILTER (WHERE period = '2022-01') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2022-01'), 0) END AS net_sum_2022_01,
  CASE WHEN count(*) FILTER (WHERE period = '2022-02') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2022-02'), 0) END AS net_sum_2022_02,
  CASE WHEN count(*) FILTER (WHERE period = '2022-03') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2022-03'), 0) END AS net_sum_2022_03,
  CASE WHEN count(*) FILTER (WHERE period = '2022-04') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2022-04'), 0) END AS net_sum_2022_04,
  CASE WHEN count(*) FILTER (WHERE period = '2022-05') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2022-05'), 0) END AS net_sum_2022_05,
  CASE WHEN count(*) FILTER (WHERE period = '2022-06') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2022-06'), 0) END AS net_sum_2022_06,
  CASE WHEN count(*) FILTER (WHERE period = '2022-07') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2022-07'), 0) END AS net_sum_2022_07,
  CASE WHEN count(*) FILTER (WHERE period = '2022-08') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2022-08'), 0) END AS net_sum_2022_08,
  CASE WHEN count(*) FILTER (WHERE period = '2022-09') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2022-09'), 0) END AS net_sum_2022_09,
  CASE WHEN count(*) FILTER (WHERE period = '2022-10') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2022-10'), 0) END AS net_sum_2022_10,
  CASE WHEN count(*) FILTER (WHERE period = '2022-11') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2022-11'), 0) END AS net_sum_2022_11,
  CASE WHEN count(*) FILTER (WHERE period = '2022-12') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2022-12'), 0) END AS net_sum_2022_12,
  CASE WHEN count(*) FILTER (WHERE period = '2023-01') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2023-01'), 0) END AS net_sum_2023_01,
  CASE WHEN count(*) FILTER (WHERE period = '2023-02') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2023-02'), 0) END AS net_sum_2023_02,
  CASE WHEN count(*) FILTER (WHERE period = '2023-03') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2023-03'), 0) END AS net_sum_2023_03,
  CASE WHEN count(*) FILTER (WHERE period = '2023-04') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2023-04'), 0) END AS net_sum_2023_04,
  CASE WHEN count(*) FILTER (WHERE period = '2023-05') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2023-05'), 0) END AS net_sum_2023_05,
  CASE WHEN count(*) FILTER (WHERE period = '2023-06') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2023-06'), 0) END AS net_sum_2023_06,
  CASE WHEN count(*) FILTER (WHERE period = '2023-07') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2023-07'), 0) END AS net_sum_2023_07,
  CASE WHEN count(*) FILTER (WHERE period = '2023-08') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2023-08'), 0) END AS net_sum_2023_08,
  CASE WHEN count(*) FILTER (WHERE period = '2023-09') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2023-09'), 0) END AS net_sum_2023_09,
  CASE WHEN count(*) FILTER (WHERE period = '2023-10') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2023-10'), 0) END AS net_sum_2023_10,
  CASE WHEN count(*) FILTER (WHERE period = '2023-11') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2023-11'), 0) END AS net_sum_2023_11,
  CASE WHEN count(*) FILTER (WHERE period = '2023-12') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2023-12'), 0) END AS net_sum_2023_12,
  CASE WHEN count(*) FILTER (WHERE period = '2024-01') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2024-01'), 0) END AS net_sum_2024_01,
  CASE WHEN count(*) FILTER (WHERE period = '2024-02') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2024-02'), 0) END AS net_sum_2024_02,
  CASE WHEN count(*) FILTER (WHERE period = '2024-03') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2024-03'), 0) END AS net_sum_2024_03,
  CASE WHEN count(*) FILTER (WHERE period = '2024-04') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2024-04'), 0) END AS net_sum_2024_04,
  CASE WHEN count(*) FILTER (WHERE period = '2024-05') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2024-05'), 0) END AS net_sum_2024_05,
  CASE WHEN count(*) FILTER (WHERE period = '2024-06') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2024-06'), 0) END AS net_sum_2024_06,
  CASE WHEN count(*) FILTER (WHERE period = '2024-07') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2024-07'), 0) END AS net_sum_2024_07,
  CASE WHEN count(*) FILTER (WHERE period = '2024-08') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2024-08'), 0) END AS net_sum_2024_08,
  CASE WHEN count(*) FILTER (WHERE period = '2024-09') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2024-09'), 0) END AS net_sum_2024_09,
  CASE WHEN count(*) FILTER (WHERE period = '2024-10') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2024-10'), 0) END AS net_sum_2024_10,
  CASE WHEN count(*) FILTER (WHERE period = '2024-11') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2024-11'), 0) END AS net_sum_2024_11,
  CASE WHEN count(*) FILTER (WHERE period = '2024-12') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2024-12'), 0) END AS net_sum_2024_12,
  CASE WHEN count(*) FILTER (WHERE period = '2025-01') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2025-01'), 0) END AS net_sum_2025_01,
  CASE WHEN count(*) FILTER (WHERE period = '2025-02') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2025-02'), 0) END AS net_sum_2025_02,
  CASE WHEN count(*) FILTER (WHERE period = '2025-03') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2025-03'), 0) END AS net_sum_2025_03,
  CASE WHEN count(*) FILTER (WHERE period = '2025-04') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2025-04'), 0) END AS net_sum_2025_04,
  CASE WHEN count(*) FILTER (WHERE period = '2025-05') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2025-05'), 0) END AS net_sum_2025_05,
  CASE WHEN count(*) FILTER (WHERE period = '2025-06') > 0 THEN coalesce(sum(net) FILTER (WHERE period = '2025-06'), 0) END AS net_sum_2025_06
FROM long GROUP BY store_code, channel, category, product_code, product_name
