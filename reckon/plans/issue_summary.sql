SELECT issue_type, count(*)::BIGINT AS issues, count(DISTINCT source_file)::BIGINT AS files FROM dup_issues GROUP BY issue_type
