WITH named AS (
  SELECT path, length AS bytes, regexp_extract(path, '^(.*)/', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS name FROM delivered_files
)
SELECT path, folder, name, bytes, reason IS NOT NULL AS excluded, reason
FROM (SELECT *, CASE WHEN starts_with(name, '~$') THEN 'lock' WHEN contains(lower(name), 'duplicate_analysis') THEN 'output'
  WHEN NOT regexp_matches(lower(name), '\.(xlsx|csv)$') THEN 'type' END AS reason FROM named)
