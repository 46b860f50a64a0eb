WITH p AS (SELECT category, product_name, sum(CASE WHEN coalesce(qty_sum_2022_01, qty_sum_2022_02, qty_sum_2022_03, qty_sum_2022_04, qty_sum_2022_05, qty_sum_2022_06, qty_sum_2022_07, qty_sum_2022_08, qty_sum_2022_09, qty_sum_2022_10, qty_sum_2022_11, qty_sum_2022_12, qty_sum_2023_01, qty_sum_2023_02, qty_sum_2023_03, qty_sum_2023_04, qty_sum_2023_05, qty_sum_2023_06, qty_sum_2023_07, qty_sum_2023_08, qty_sum_2023_09, qty_sum_2023_10, qty_sum_2023_11, qty_sum_2023_12, qty_sum_2024_01, qty_sum_2024_02, qty_sum_2024_03, qty_sum_2024_04, qty_sum_2024_05, qty_sum_2024_06, qty_sum_2024_07, qty_sum_2024_08, qty_sum_2024_09, qty_sum_2024_10, qty_sum_2024_11, qty_sum_2024_12, qty_sum_2025_01, qty_sum_2025_02, qty_sum_2025_03, qty_sum_2025_04, qty_sum_2025_05, qty_sum_2025_06) IS NOT NULL THEN coalesce(qty_sum_2022_01, 0) + coalesce(qty_sum_2022_02, 0) + coalesce(qty_sum_2022_03, 0) + coalesce(qty_sum_2022_04, 0) + coalesce(qty_sum_2022_05, 0) + coalesce(qty_sum_2022_06, 0) + coalesce(qty_sum_2022_07, 0) + coalesce(qty_sum_2022_08, 0) + coalesce(qty_sum_2022_09, 0) + coalesce(qty_sum_2022_10, 0) + coalesce(qty_sum_2022_11, 0) + coalesce(qty_sum_2022_12, 0) + coalesce(qty_sum_2023_01, 0) + coalesce(qty_sum_2023_02, 0) + coalesce(qty_sum_2023_03, 0) + coalesce(qty_sum_2023_04, 0) + coalesce(qty_sum_2023_05, 0) + coalesce(qty_sum_2023_06, 0) + coalesce(qty_sum_2023_07, 0) + coalesce(qty_sum_2023_08, 0) + coalesce(qty_sum_2023_09, 0) + coalesce(qty_sum_2023_10, 0) + coalesce(qty_sum_2023_11, 0) + coalesce(qty_sum_2023_12, 0) + coalesce(qty_sum_2024_01, 0) + coalesce(qty_sum_2024_02, 0) + coalesce(qty_sum_2024_03, 0) + coalesce(qty_sum_2024_04, 0) + coalesce(qty_sum_2024_05, 0) + coalesce(qty_sum_2024_06, 0) + coalesce(qty_sum_2024_07, 0) + coalesce(qty_sum_2024_08, 0) + coalesce(qty_sum_2024_09, 0) + coalesce(qty_sum_2024_10, 0) + coalesce(qty_sum_2024_11, 0) + coalesce(qty_sum_2024_12, 0) + coalesce(qty_sum_2025_01, 0) + coalesce(qty_sum_2025_02, 0) + coalesce(qty_sum_2025_03, 0) + coalesce(qty_sum_2025_04, 0) + coalesce(qty_sum_2025_05, 0) + coalesce(qty_sum_2025_06, 0) END) AS qty FROM wide_sheet GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY qty DESC NULLS LAST, product_name ASC NULLS LAST) AS rank FROM p)
SELECT category, product_name, qty, rank::INTEGER AS rank FROM r WHERE rank <= 5
