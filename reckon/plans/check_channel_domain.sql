WITH per AS (SELECT channel, count(*)::BIGINT AS rows FROM wide_sheet GROUP BY channel),
e AS (SELECT * FROM (VALUES ('堂食'), ('外卖')) t(channel))
SELECT channel, rows, CASE WHEN channel IN ('堂食', '外卖') THEN 'expected' ELSE 'unexpected' END AS status, channel IN ('堂食', '外卖') AND channel IS NOT NULL AS ok FROM per
UNION ALL
SELECT channel, 0::BIGINT, 'missing', false FROM e WHERE channel NOT IN (SELECT channel FROM per WHERE channel IS NOT NULL)
