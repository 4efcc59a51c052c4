SELECT opportunity_id,
       CASE WHEN r.opportunity_id IS NULL THEN 'lingering'
            WHEN m.opportunity_id IS NULL THEN 'missing' ELSE 'different' END AS drift,
       m.stage_name AS merged_stage, r.stage_name AS rebuilt_stage,
       m.amount AS merged_amount, r.amount AS rebuilt_amount
FROM ({stg_opportunities_incremental} EXCEPT {refreshed_deals}) m
FULL JOIN ({refreshed_deals} EXCEPT {stg_opportunities_incremental}) r USING (opportunity_id)
