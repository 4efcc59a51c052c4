WITH synced(table_name, record_id, stamp, watermark, stored_stamp) AS (
    SELECT 'accounts', account_id, s._fivetran_synced, {account_watermark}, t._fivetran_synced
    FROM account_syncs s LEFT JOIN {stg_accounts_incremental} t USING (account_id)
    UNION ALL
    SELECT 'opportunities', opportunity_id, s._fivetran_synced, {deal_watermark}, t._fivetran_synced
    FROM opportunity_syncs s LEFT JOIN {stg_opportunities_incremental} t USING (opportunity_id)
)
SELECT table_name, record_id, stamp AS _fivetran_synced,
       CASE WHEN stamp < watermark THEN 'late' WHEN stamp = watermark THEN 'at_watermark'
            ELSE 'no_stamp' END AS reason,
       count(*) AS row_count, coalesce(stored_stamp > stamp, false) AS superseded
FROM synced
WHERE record_id IS NOT NULL AND (stamp IS NULL OR stamp <= watermark)
GROUP BY ALL
