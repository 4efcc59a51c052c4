SELECT day, count(opportunity_id) AS open_deals, count(DISTINCT account_id) AS open_accounts,
       coalesce(sum(amount), 0) AS open_amount
FROM (
    SELECT CAST(unnest(generate_series(DATE '2023-04-01', DATE '2025-03-31', INTERVAL 1 DAY))
                AS DATE) AS day
)
LEFT JOIN {revenue_mart_build}
    ON CAST(created_date AS DATE) <= day AND (pipeline_stage_bucket <> 'Closed' OR close_date > day)
GROUP BY day
