SELECT period, CAST(period || '-01' AS DATE) AS date, year(CAST(period || '-01' AS DATE))::INTEGER AS year,
  month(CAST(period || '-01' AS DATE))::INTEGER AS month, '第' || quarter(CAST(period || '-01' AS DATE)) || '季' AS quarter
FROM (SELECT DISTINCT period FROM pos_detail WHERE period IS NOT NULL)
