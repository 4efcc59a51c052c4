SELECT 'raw_accounts' AS table_name, *
FROM (WITH source AS (FROM raw_accounts) FROM {column_gaps})
UNION ALL
SELECT 'account_syncs' AS table_name, *
FROM (WITH source AS (FROM account_syncs) FROM {column_gaps})
UNION ALL
SELECT 'raw_opportunities' AS table_name, *
FROM (WITH source AS (FROM raw_opportunities) FROM {column_gaps})
UNION ALL
SELECT 'opportunity_syncs' AS table_name, *
FROM (WITH source AS (FROM opportunity_syncs) FROM {column_gaps})
UNION ALL
SELECT 'raw_page_views' AS table_name, *
FROM (WITH source AS (FROM raw_page_views) FROM {column_gaps})
