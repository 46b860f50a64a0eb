WITH t AS (
  SELECT count(*)::BIGINT AS rows,
    count(*) FILTER (WHERE abs(coalesce(gross, 0) - coalesce(discount, 0) - coalesce(net, 0)) > 0.01)::BIGINT AS violations,
    sum(coalesce(gross, 0)) AS gross, sum(coalesce(discount, 0)) AS discount, sum(coalesce(net, 0)) AS net
  FROM pos_detail
)
SELECT rows, violations, violations / rows AS share, gross, discount, net, gross - discount - net AS residual,
  CASE WHEN gross <> 0 THEN net / gross END AS net_to_gross FROM t
