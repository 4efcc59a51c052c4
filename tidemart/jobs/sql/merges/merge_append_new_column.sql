WITH batch AS (SELECT * EXCLUDE (is_deleted) FROM {deal_batch} WHERE NOT is_deleted)
FROM batch
UNION ALL
SELECT *, NULL FROM {stg_opportunities_full_build} ANTI JOIN batch USING (opportunity_id)
