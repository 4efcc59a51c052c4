WITH source AS (FROM account_syncs WHERE _fivetran_synced > {account_watermark}),
     batch AS {staged_accounts}
FROM batch UNION ALL FROM {stg_accounts_full_build} ANTI JOIN batch USING (account_id)
