SELECT table_name, row_count, tagged_columns,
       CAST(count(passed) AS INTEGER) AS checks_run,
       CAST(count(*) FILTER (NOT passed) AS INTEGER) AS checks_failed
FROM {built_tables} LEFT JOIN {check_report} USING (table_name)
GROUP BY ALL
