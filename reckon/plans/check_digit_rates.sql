WITH ids AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(tkt_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[0-9]{13}') THEN 'width13' WHEN regexp_full_match(regexp_replace(tkt_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[0-9]{1,12}') THEN 'padded' END AS population,
    lpad(regexp_replace(tkt_num, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), 13, '0') AS d FROM tickets
), n AS (
  SELECT population, CAST(substr(d, 1, 12) AS BIGINT) AS a112, CAST(substr(d, 4, 9) AS BIGINT) AS a412, CAST(substr(d, 4, 10) AS BIGINT) AS a413,
    CAST(d AS BIGINT) AS a113, CAST(substr(d, 13, 1) AS BIGINT) AS d13 FROM ids WHERE population IS NOT NULL
), g AS (
  SELECT population, count(d13) AS checked, count(*) FILTER (WHERE a112 % 7 = d13) AS r1, count(*) FILTER (WHERE a412 % 7 = d13) AS r2,
    count(*) FILTER (WHERE a413 % 7 = 0) AS r3, count(*) FILTER (WHERE a113 % 7 = 0) AS r4, count(*) FILTER (WHERE a112 % 11 = d13) AS r5
  FROM (VALUES ('width13'), ('padded')) p(population) LEFT JOIN n USING (population) GROUP BY population
), l AS (
  SELECT population, 'r1' AS rule, checked, r1 AS passed FROM g UNION ALL SELECT population, 'r2', checked, r2 FROM g
  UNION ALL SELECT population, 'r3', checked, r3 FROM g UNION ALL SELECT population, 'r4', checked, r4 FROM g UNION ALL SELECT population, 'r5', checked, r5 FROM g
), best AS (SELECT max(passed / nullif(checked, 0)) AS b FROM l WHERE population = 'width13')
SELECT population, rule, checked::BIGINT AS checked, passed::BIGINT AS passed, passed / nullif(checked, 0) AS rate,
  CASE WHEN best.b > 0.95 THEN 'holds' WHEN best.b < 0.5 THEN 'fails' ELSE 'unclear' END AS verdict FROM l, best
