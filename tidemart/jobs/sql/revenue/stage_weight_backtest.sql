SELECT a.stage_name, count(*) AS deals,
       count(*) FILTER (b.stage_name = 'CLOSED WON') AS won,
       count(*) FILTER (b.stage_name = 'CLOSED LOST') AS lost,
       count(*) FILTER (b.opportunity_id IS NULL) AS removed,
       deals - won - lost - removed AS still_open,
       won / nullif(won + lost, 0) AS win_rate,
       coalesce(sum(a.weighted_amount) FILTER (b.pipeline_stage_bucket = 'Closed'), 0)
           AS forecast_amount,
       coalesce(sum(b.amount) FILTER (b.stage_name = 'CLOSED WON'), 0) AS realised_amount
FROM {revenue_mart_build} a LEFT JOIN {project_full_refresh} b USING (opportunity_id)
WHERE a.pipeline_stage_bucket <> 'Closed'
GROUP BY a.stage_name
