WITH al AS (
  SELECT upper(regexp_replace(alias, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS key, min({'s': source, 'c': regexp_replace(canonical, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')}).c AS canonical FROM header_aliases GROUP BY 1
), known AS (
  SELECT DISTINCT regexp_replace(a.alias, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS name, al.canonical, 0 AS pref FROM header_aliases a JOIN al ON upper(regexp_replace(a.alias, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) = al.key
  UNION SELECT DISTINCT regexp_replace(canonical, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), regexp_replace(canonical, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), 1 FROM header_aliases
), h AS (SELECT * FROM ticket_headers WHERE NOT starts_with(source_file, '~$') AND NOT contains(lower(source_file), 'duplicate_analysis')),
m AS (
  SELECT h.source_file, h.position, h.header,
    (SELECT min({'p': k.pref, 'c': k.canonical}) FROM known k WHERE k.name = regexp_replace(h.header, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS e,
    (SELECT min({'p': k.pref, 'c': k.canonical}) FROM known k WHERE upper(k.name) = upper(regexp_replace(h.header, '\A[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'))) AS u
  FROM h
), o AS (
  SELECT source_file, position, header, CASE WHEN e IS NOT NULL THEN 'exact' WHEN u IS NOT NULL THEN 'upper' ELSE 'unmapped' END AS status,
    coalesce(e.c, u.c) AS target FROM m
)
SELECT source_file, position, header, status, target,
  coalesce(target IS NOT NULL AND count(*) OVER (PARTITION BY source_file, target) > 1, false) AS collides FROM o
