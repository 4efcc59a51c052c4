WITH source AS (FROM account_syncs WHERE _fivetran_synced >= {account_watermark} - INTERVAL 7 DAY)
SELECT DISTINCT ON (account_id) * EXCLUDE (is_stored)
FROM (
    SELECT *, true AS is_stored FROM {stg_accounts_full_build}
    UNION ALL
    SELECT *, false FROM {staged_accounts}
)
ORDER BY account_id, _fivetran_synced DESC, is_stored DESC
