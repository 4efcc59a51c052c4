SELECT table_name, account_id, count(*) AS failing_rows,
       (account_id IN (SELECT account_id FROM account_syncs)) IS TRUE AS arrives_later
FROM (
    SELECT 'opportunities' AS table_name, account_id FROM {stg_opportunities_full_build}
    UNION ALL SELECT 'page_views', account_id FROM {stg_page_views_full_build}
)
ANTI JOIN {stg_accounts_full_build} USING (account_id)
WHERE account_id IS NOT NULL
GROUP BY table_name, account_id
