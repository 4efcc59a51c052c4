SELECT 'accounts' AS table_name, * FROM (
    WITH earlier AS {stg_accounts_incremental},
         later AS (WITH source AS {all_account_rows} FROM {staged_accounts})
    FROM {column_differences}
)
UNION ALL
SELECT 'opportunities', * FROM (
    WITH earlier AS {stg_opportunities_incremental}, later AS {refreshed_deals}
    FROM {column_differences}
)
UNION ALL
SELECT 'revops_pipeline', * FROM (
    WITH earlier AS {project_incremental_run}, later AS {project_full_refresh}
    FROM {column_differences}
)
