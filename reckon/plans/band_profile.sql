WITH l AS (
  SELECT source_file, 'collected_tax' AS amount, collected_tax AS v FROM tickets UNION ALL SELECT source_file, 'remit_amount', remit_amount FROM tickets
), g AS (
  SELECT source_file, amount, coalesce(CASE WHEN v <= 140 THEN 'A' WHEN v <= 260 THEN 'B' WHEN v IS NOT NULL THEN 'C' END, '(empty)') AS band, count(*) AS rows, sum(v) AS total, min(v) AS min, max(v) AS max
  FROM l GROUP BY ALL
)
SELECT source_file, amount, band, rows::BIGINT AS rows, rows / sum(rows) OVER (PARTITION BY source_file, amount) AS share, total, min, max FROM g
