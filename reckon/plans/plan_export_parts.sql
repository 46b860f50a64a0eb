WITH RECURSIVE m AS (
  SELECT period, rows, row_number() OVER (ORDER BY period) AS i FROM (SELECT period, count(*) AS rows FROM pos_detail WHERE period IS NOT NULL GROUP BY period) c
), walk AS (
  SELECT i, period, rows, 1 AS part, rows AS used FROM m WHERE i = 1
  UNION ALL
  SELECT m.i, m.period, m.rows,
    CASE WHEN w.used + m.rows > 1048571 THEN w.part + 1 ELSE w.part END,
    CASE WHEN w.used + m.rows > 1048571 THEN m.rows ELSE w.used + m.rows END
  FROM walk w JOIN m ON m.i = w.i + 1
)
SELECT period, rows::BIGINT AS rows, part::INTEGER AS part,
  CASE WHEN min(period) OVER (PARTITION BY part) = max(period) OVER (PARTITION BY part) THEN min(period) OVER (PARTITION BY part)
       ELSE min(period) OVER (PARTITION BY part) || '~' || max(period) OVER (PARTITION BY part) END AS label,
  sum(rows) OVER (PARTITION BY part)::BIGINT AS part_rows
FROM walk
