SELECT table_name,
       table_name IN ('opportunities', 'revops_pipeline') AS refreshed,
       if(table_name = 'opportunities', 2, 1) AS revision,
       if(refreshed, (SELECT count(*) FROM {refreshed_deals}), row_count) AS row_count
FROM {built_tables}
