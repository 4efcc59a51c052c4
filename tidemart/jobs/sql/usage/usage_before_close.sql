SELECT opportunity_id, d.account_id, stage_name, close_date, count(event_id) AS views,
       count(DISTINCT CAST(event_timestamp AS DATE)) AS active_days,
       count(DISTINCT module) AS modules,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS duration_ms
FROM {project_full_refresh} d
LEFT JOIN {stg_page_views_full_build} v
    ON d.account_id = v.account_id
   AND CAST(event_timestamp AS DATE) BETWEEN close_date - 30 AND close_date - 1
WHERE pipeline_stage_bucket = 'Closed'
GROUP BY 1, 2, 3, 4
