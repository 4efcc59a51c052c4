WITH pending AS (SELECT account_id FROM account_syncs WHERE _fivetran_synced > {account_watermark}),
     ids AS (SELECT count(*) AS n FROM pending WHERE account_id IS NOT NULL GROUP BY account_id),
     sizes AS (
         SELECT (SELECT count(*) FROM {stg_accounts_full_build}) AS built,
                (SELECT count(*) FROM {stg_accounts_incremental}) AS grown,
                (SELECT count(*) FROM pending WHERE account_id IS NULL) AS keyless,
                (SELECT count(*) FROM ids WHERE n > 1) AS repeated
     )
SELECT 'unreduced' AS batch_name, (SELECT count(*) FROM pending) AS batch_rows,
       keyless AS null_key_rows, repeated AS repeated_keys, keyless + repeated = 0 AS merged,
       if(merged, grown, built) AS table_rows
FROM sizes
UNION ALL
SELECT 'reduced', (SELECT count(*) FROM ids), 0, 0, true, grown FROM sizes
