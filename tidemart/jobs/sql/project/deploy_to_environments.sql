SELECT target, table_name,
       if(target = 'prod', 'prod_db', 'dev_db') AS database_name,
       if(target = 'dev', 'REVOPS_DEV_SANDBOX', layer) AS schema_name,
       if(target = 'dev', layer || '__' || table_name, table_name) AS object_name,
       row_count,
       if(target = 'dev', 0, tagged_columns) AS tagged_columns
FROM {built_tables}, (VALUES ('dev'), ('preprod'), ('prod')) targets(target)
