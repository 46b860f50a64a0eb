SELECT source_file, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE collected_tax IS NOT NULL AND remit_amount IS NOT NULL)::BIGINT AS both,
  count(*) FILTER (WHERE abs(collected_tax - remit_amount) > 0.005)::BIGINT AS differ,
  count(*) FILTER (WHERE abs(collected_tax - remit_amount) > 0.005) / count(*) AS share,
  coalesce(sum(collected_tax - remit_amount) FILTER (WHERE abs(collected_tax - remit_amount) > 0.005), 0) AS signed_sum
FROM tickets GROUP BY source_file
