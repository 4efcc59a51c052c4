SELECT billing_state, count(*) AS deals, count(DISTINCT account_id) AS accounts,
       coalesce(sum(amount) FILTER (stage_name = 'CLOSED WON'), 0) AS won_amount,
       coalesce(sum(weighted_amount) FILTER (pipeline_stage_bucket <> 'Closed'), 0)
           AS open_weighted_amount
FROM {revenue_mart_build}
GROUP BY billing_state
