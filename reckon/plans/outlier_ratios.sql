WITH ratios AS (SELECT collected_tax / remit_amount AS ratio FROM tickets WHERE collected_tax > 260 AND remit_amount IS NOT NULL AND remit_amount <> 0),
r AS (SELECT ratio, CASE WHEN ratio < 100 THEN round_even(ratio, 1) ELSE round_even(ratio, -1) END AS rounded FROM ratios),
s AS (
  SELECT (SELECT count(*) FROM tickets WHERE collected_tax > 260) AS outliers, (SELECT count(*) FROM tickets) AS all_rows,
    min(ratio) AS min_ratio, max(ratio) AS max_ratio, (list_sort(list(ratio)))[(count(*) // 2) + 1] AS median_ratio,
    count(DISTINCT rounded) AS distinct_rounded FROM r
), t AS (SELECT rounded, count(*) AS rows, row_number() OVER (ORDER BY count(*) DESC, rounded) AS rank FROM r GROUP BY rounded)
SELECT t.rounded AS rounded_ratio, t.rows::BIGINT AS rows, t.rank::INTEGER AS rank, s.outliers::BIGINT AS outliers, s.outliers / s.all_rows AS share,
  s.min_ratio, s.median_ratio, s.max_ratio, s.distinct_rounded::BIGINT AS distinct_rounded
FROM t, s WHERE t.rank <= 8
