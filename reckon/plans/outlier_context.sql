WITH o AS (SELECT * FROM tickets WHERE collected_tax > 260),
l AS (
  SELECT 'flight_yearmonth' AS "column", coalesce(flight_yearmonth, '(blank)') AS value FROM o
  UNION ALL SELECT 'pax_category' AS "column", coalesce(pax_category, '(blank)') AS value FROM o
  UNION ALL SELECT 'office_id' AS "column", coalesce(office_id, '(blank)') AS value FROM o
  UNION ALL SELECT 'inbound_region' AS "column", coalesce(inbound_region, '(blank)') AS value FROM o
  UNION ALL SELECT 'flight_arr_station' AS "column", coalesce(flight_arr_station, '(blank)') AS value FROM o
  UNION ALL SELECT 'tkt_stk' AS "column", coalesce(tkt_stk, '(blank)') AS value FROM o
  UNION ALL SELECT 'collect_ccy' AS "column", coalesce(collect_ccy, '(blank)') AS value FROM o
), c AS (SELECT "column", value, count(*) AS n FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS r FROM c)
SELECT "column", sum(n)::BIGINT AS outliers, count(*)::BIGINT AS "distinct",
  string_agg(value || ':' || n, '|' ORDER BY r) FILTER (WHERE r <= 5) AS top_values,
  max(n) FILTER (WHERE r = 1) / sum(n) AS top_share, max(n) FILTER (WHERE r = 1) / sum(n) > 0.8 AS concentrated
FROM r GROUP BY "column"
