SELECT source_file, row_no, collected_tax, CASE WHEN collected_tax <= 140 THEN 'A' WHEN collected_tax <= 260 THEN 'B' WHEN collected_tax IS NOT NULL THEN 'C' END AS band FROM tickets
