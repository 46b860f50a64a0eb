WITH books AS (SELECT * FROM sheet_rows WHERE starts_with(source_file, '销售明细_') AND ends_with(source_file, '.xlsx') AND NOT contains(lower(source_file), 'duplicate_analysis') AND NOT starts_with(source_file, '~$')), probe AS (SELECT * FROM books WHERE row_no <= 10), cells AS (
  SELECT source_file, sheet, row_no, position, cell, m FROM (
    SELECT source_file, sheet, row_no, generate_subscripts(cells, 1) - 1 AS position, unnest(cells) AS cell FROM probe
  ), LATERAL (SELECT regexp_replace(cell, '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g') AS t), LATERAL (SELECT CASE WHEN t <> '' AND t = '系统商品名称' THEN {'tier': 'exact', 'target': '系统商品名称'} WHEN t <> '' AND t = '营业日期' THEN {'tier': 'exact', 'target': '营业日期'} WHEN t <> '' AND t = '门店名称' THEN {'tier': 'exact', 'target': '门店名称'} WHEN t <> '' AND t = '门店编码' THEN {'tier': 'exact', 'target': '门店编码'} WHEN t <> '' AND t = '销售渠道' THEN {'tier': 'exact', 'target': '销售渠道'} WHEN t <> '' AND t = '商品编码' THEN {'tier': 'exact', 'target': '商品编码'} WHEN t <> '' AND t = '产品分类' THEN {'tier': 'exact', 'target': '产品分类'} WHEN t <> '' AND t = '商品名称' THEN {'tier': 'exact', 'target': '商品名称'} WHEN t <> '' AND t = '商品数量' THEN {'tier': 'exact', 'target': '商品数量'} WHEN t <> '' AND t = '应收金额' THEN {'tier': 'exact', 'target': '应收金额'} WHEN t <> '' AND t = '实收金额' THEN {'tier': 'exact', 'target': '实收金额'} WHEN t <> '' AND t = '优惠金额' THEN {'tier': 'exact', 'target': '优惠金额'} WHEN t <> '' AND t = '城市' THEN {'tier': 'exact', 'target': '城市'} WHEN t <> '' AND t = '公司' THEN {'tier': 'exact', 'target': '公司'} WHEN t <> '' AND t = '规格' THEN {'tier': 'exact', 'target': '规格'} WHEN t <> '' AND starts_with(t, '系统商品名称') THEN {'tier': 'prefix', 'target': '系统商品名称'} WHEN t <> '' AND starts_with(t, '营业日期') THEN {'tier': 'prefix', 'target': '营业日期'} WHEN t <> '' AND starts_with(t, '门店名称') THEN {'tier': 'prefix', 'target': '门店名称'} WHEN t <> '' AND starts_with(t, '门店编码') THEN {'tier': 'prefix', 'target': '门店编码'} WHEN t <> '' AND starts_with(t, '销售渠道') THEN {'tier': 'prefix', 'target': '销售渠道'} WHEN t <> '' AND starts_with(t, '商品编码') THEN {'tier': 'prefix', 'target': '商品编码'} WHEN t <> '' AND starts_with(t, '产品分类') THEN {'tier': 'prefix', 'target': '产品分类'} WHEN t <> '' AND starts_with(t, '商品名称') THEN {'tier': 'prefix', 'target': '商品名称'} WHEN t <> '' AND starts_with(t, '商品数量') THEN {'tier': 'prefix', 'target': '商品数量'} WHEN t <> '' AND starts_with(t, '应收金额') THEN {'tier': 'prefix', 'target': '应收金额'} WHEN t <> '' AND starts_with(t, '实收金额') THEN {'tier': 'prefix', 'target': '实收金额'} WHEN t <> '' AND starts_with(t, '优惠金额') THEN {'tier': 'prefix', 'target': '优惠金额'} WHEN t <> '' AND starts_with(t, '城市') THEN {'tier': 'prefix', 'target': '城市'} WHEN t <> '' AND starts_with(t, '公司') THEN {'tier': 'prefix', 'target': '公司'} WHEN t <> '' AND starts_with(t, '规格') THEN {'tier': 'prefix', 'target': '规格'} WHEN t <> '' AND contains(t, '系统商品名称') THEN {'tier': 'contains', 'target': '系统商品名称'} WHEN t <> '' AND contains(t, '营业日期') THEN {'tier': 'contains', 'target': '营业日期'} WHEN t <> '' AND contains(t, '门店名称') THEN {'tier': 'contains', 'target': '门店名称'} WHEN t <> '' AND contains(t, '门店编码') THEN {'tier': 'contains', 'target': '门店编码'} WHEN t <> '' AND contains(t, '销售渠道') THEN {'tier': 'contains', 'target': '销售渠道'} WHEN t <> '' AND contains(t, '商品编码') THEN {'tier': 'contains', 'target': '商品编码'} WHEN t <> '' AND contains(t, '产品分类') THEN {'tier': 'contains', 'target': '产品分类'} WHEN t <> '' AND contains(t, '商品名称') THEN {'tier': 'contains', 'target': '商品名称'} WHEN t <> '' AND contains(t, '商品数量') THEN {'tier': 'contains', 'target': '商品数量'} WHEN t <> '' AND contains(t, '应收金额') THEN {'tier': 'contains', 'target': '应收金额'} WHEN t <> '' AND contains(t, '实收金额') THEN {'tier': 'contains', 'target': '实收金额'} WHEN t <> '' AND contains(t, '优惠金额') THEN {'tier': 'contains', 'target': '优惠金额'} WHEN t <> '' AND contains(t, '城市') THEN {'tier': 'contains', 'target': '城市'} WHEN t <> '' AND contains(t, '公司') THEN {'tier': 'contains', 'target': '公司'} WHEN t <> '' AND contains(t, '规格') THEN {'tier': 'contains', 'target': '规格'} END AS m)
), taken AS (
  SELECT *, CASE WHEN m IS NOT NULL AND position = min(position) OVER (PARTITION BY source_file, sheet, row_no, m.target) THEN m END AS tm FROM cells
),
hits AS (SELECT source_file, sheet, row_no, count(DISTINCT tm.target) AS hits FROM taken GROUP BY ALL),
ps AS (SELECT source_file, sheet, min(row_no) FILTER (WHERE hits >= 5) AS header_row, max(hits) AS max_hits FROM hits GROUP BY ALL),
det AS (
  SELECT s.source_file, s.sheet, ps.header_row, coalesce(h.hits, ps.max_hits, 0)::INTEGER AS hits,
    CASE WHEN ps.header_row IS NOT NULL THEN 'found' ELSE 'none' END AS status
  FROM (SELECT DISTINCT source_file, sheet FROM books) s LEFT JOIN ps USING (source_file, sheet)
  LEFT JOIN hits h ON h.source_file = s.source_file AND h.sheet = s.sheet AND h.row_no = ps.header_row
)
SELECT * FROM det
