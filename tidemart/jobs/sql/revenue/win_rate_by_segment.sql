SELECT industry, customer_tier,
       count(*) FILTER (stage_name = 'CLOSED WON') AS won,
       count(*) FILTER (stage_name = 'CLOSED LOST') AS lost,
       won / (won + lost) AS win_rate,
       coalesce(sum(amount) FILTER (stage_name = 'CLOSED WON'), 0) AS won_amount,
       median(days_to_close) FILTER (stage_name = 'CLOSED WON') AS median_days_to_win
FROM {revenue_mart_build}
WHERE pipeline_stage_bucket = 'Closed'
GROUP BY industry, customer_tier
