WITH cal AS (
  SELECT strftime(d, '%Y-%m') AS period FROM range(DATE '2022-01-01', DATE '2025-07-01', INTERVAL 1 MONTH) t(d)
), c AS (SELECT period, count(*) AS rows FROM pos_detail WHERE period IS NOT NULL GROUP BY period),
j AS (SELECT cal.period, coalesce(c.rows, 0)::BIGINT AS rows FROM cal LEFT JOIN c USING (period)),
r AS (SELECT *, row_number() OVER (ORDER BY CASE WHEN rows > 0 THEN 0 ELSE 1 END, rows, period) AS r FROM j)
SELECT period, rows, CASE WHEN rows = 0 THEN 'missing' WHEN r <= 5 THEN 'thin' ELSE 'ok' END AS status FROM r
