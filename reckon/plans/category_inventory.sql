WITH r AS (
  SELECT store_code, channel, category, product_code, product_name, coalesce(qty_sum_2022_01, 0) + coalesce(qty_sum_2022_02, 0) + coalesce(qty_sum_2022_03, 0) + coalesce(qty_sum_2022_04, 0) + coalesce(qty_sum_2022_05, 0) + coalesce(qty_sum_2022_06, 0) + coalesce(qty_sum_2022_07, 0) + coalesce(qty_sum_2022_08, 0) + coalesce(qty_sum_2022_09, 0) + coalesce(qty_sum_2022_10, 0) + coalesce(qty_sum_2022_11, 0) + coalesce(qty_sum_2022_12, 0) + coalesce(qty_sum_2023_01, 0) + coalesce(qty_sum_2023_02, 0) + coalesce(qty_sum_2023_03, 0) + coalesce(qty_sum_2023_04, 0) + coalesce(qty_sum_2023_05, 0) + coalesce(qty_sum_2023_06, 0) + coalesce(qty_sum_2023_07, 0) + coalesce(qty_sum_2023_08, 0) + coalesce(qty_sum_2023_09, 0) + coalesce(qty_sum_2023_10, 0) + coalesce(qty_sum_2023_11, 0) + coalesce(qty_sum_2023_12, 0) + coalesce(qty_sum_2024_01, 0) + coalesce(qty_sum_2024_02, 0) + coalesce(qty_sum_2024_03, 0) + coalesce(qty_sum_2024_04, 0) + coalesce(qty_sum_2024_05, 0) + coalesce(qty_sum_2024_06, 0) + coalesce(qty_sum_2024_07, 0) + coalesce(qty_sum_2024_08, 0) + coalesce(qty_sum_2024_09, 0) + coalesce(qty_sum_2024_10, 0) + coalesce(qty_sum_2024_11, 0) + coalesce(qty_sum_2024_12, 0) + coalesce(qty_sum_2025_01, 0) + coalesce(qty_sum_2025_02, 0) + coalesce(qty_sum_2025_03, 0) + coalesce(qty_sum_2025_04, 0) + coalesce(qty_sum_2025_05, 0) + coalesce(qty_sum_2025_06, 0) AS qty, coalesce(gross_sum_2022_01, 0) + coalesce(gross_sum_2022_02, 0) + coalesce(gross_sum_2022_03, 0) + coalesce(gross_sum_2022_04, 0) + coalesce(gross_sum_2022_05, 0) + coalesce(gross_sum_2022_06, 0) + coalesce(gross_sum_2022_07, 0) + coalesce(gross_sum_2022_08, 0) + coalesce(gross_sum_2022_09, 0) + coalesce(gross_sum_2022_10, 0) + coalesce(gross_sum_2022_11, 0) + coalesce(gross_sum_2022_12, 0) + coalesce(gross_sum_2023_01, 0) + coalesce(gross_sum_2023_02, 0) + coalesce(gross_sum_2023_03, 0) + coalesce(gross_sum_2023_04, 0) + coalesce(gross_sum_2023_05, 0) + coalesce(gross_sum_2023_06, 0) + coalesce(gross_sum_2023_07, 0) + coalesce(gross_sum_2023_08, 0) + coalesce(gross_sum_2023_09, 0) + coalesce(gross_sum_2023_10, 0) + coalesce(gross_sum_2023_11, 0) + coalesce(gross_sum_2023_12, 0) + coalesce(gross_sum_2024_01, 0) + coalesce(gross_sum_2024_02, 0) + coalesce(gross_sum_2024_03, 0) + coalesce(gross_sum_2024_04, 0) + coalesce(gross_sum_2024_05, 0) + coalesce(gross_sum_2024_06, 0) + coalesce(gross_sum_2024_07, 0) + coalesce(gross_sum_2024_08, 0) + coalesce(gross_sum_2024_09, 0) + coalesce(gross_sum_2024_10, 0) + coalesce(gross_sum_2024_11, 0) + coalesce(gross_sum_2024_12, 0) + coalesce(gross_sum_2025_01, 0) + coalesce(gross_sum_2025_02, 0) + coalesce(gross_sum_2025_03, 0) + coalesce(gross_sum_2025_04, 0) + coalesce(gross_sum_2025_05, 0) + coalesce(gross_sum_2025_06, 0) AS gross, coalesce(net_sum_2022_01, 0) + coalesce(net_sum_2022_02, 0) + coalesce(net_sum_2022_03, 0) + coalesce(net_sum_2022_04, 0) + coalesce(net_sum_2022_05, 0) + coalesce(net_sum_2022_06, 0) + coalesce(net_sum_2022_07, 0) + coalesce(net_sum_2022_08, 0) + coalesce(net_sum_2022_09, 0) + coalesce(net_sum_2022_10, 0) + coalesce(net_sum_2022_11, 0) + coalesce(net_sum_2022_12, 0) + coalesce(net_sum_2023_01, 0) + coalesce(net_sum_2023_02, 0) + coalesce(net_sum_2023_03, 0) + coalesce(net_sum_2023_04, 0) + coalesce(net_sum_2023_05, 0) + coalesce(net_sum_2023_06, 0) + coalesce(net_sum_2023_07, 0) + coalesce(net_sum_2023_08, 0) + coalesce(net_sum_2023_09, 0) + coalesce(net_sum_2023_10, 0) + coalesce(net_sum_2023_11, 0) + coalesce(net_sum_2023_12, 0) + coalesce(net_sum_2024_01, 0) + coalesce(net_sum_2024_02, 0) + coalesce(net_sum_2024_03, 0) + coalesce(net_sum_2024_04, 0) + coalesce(net_sum_2024_05, 0) + coalesce(net_sum_2024_06, 0) + coalesce(net_sum_2024_07, 0) + coalesce(net_sum_2024_08, 0) + coalesce(net_sum_2024_09, 0) + coalesce(net_sum_2024_10, 0) + coalesce(net_sum_2024_11, 0) + coalesce(net_sum_2024_12, 0) + coalesce(net_sum_2025_01, 0) + coalesce(net_sum_2025_02, 0) + coalesce(net_sum_2025_03, 0) + coalesce(net_sum_2025_04, 0) + coalesce(net_sum_2025_05, 0) + coalesce(net_sum_2025_06, 0) AS net,
    (store_code IS NULL OR channel IS NULL OR category IS NULL OR product_code IS NULL OR product_name IS NULL) AS bk
  FROM wide_sheet
)
SELECT 'category' AS level, category, count(*)::BIGINT AS rows, count(DISTINCT store_code)::BIGINT AS stores, count(DISTINCT product_code)::BIGINT AS codes,
  count(DISTINCT product_name)::BIGINT AS names, sum(qty) AS qty, sum(gross) AS gross, sum(net) AS net, count(*) FILTER (WHERE bk)::BIGINT AS blank_key_rows
FROM r GROUP BY category
UNION ALL
SELECT 'overall', NULL, count(*)::BIGINT, count(DISTINCT store_code)::BIGINT, count(DISTINCT product_code)::BIGINT, count(DISTINCT product_name)::BIGINT,
  sum(qty), sum(gross), sum(net), count(*) FILTER (WHERE bk)::BIGINT FROM r
