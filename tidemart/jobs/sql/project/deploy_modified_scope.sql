WITH preprod AS (
    WITH staged AS {stg_opportunities_full_build}, accounts AS {stg_accounts_full_build}
    FROM {revised_mart_rows}
), prod AS (
    WITH staged AS {refreshed_deals}, accounts AS {stg_accounts_incremental}
    FROM {revised_mart_rows}
)
SELECT 'dev' AS branch, 'preprod' AS target, * FROM preprod
UNION ALL SELECT 'dev', 'prod', * FROM {project_incremental_run}
UNION ALL SELECT 'main', 'preprod', * FROM preprod
UNION ALL SELECT 'main', 'prod', * FROM prod
