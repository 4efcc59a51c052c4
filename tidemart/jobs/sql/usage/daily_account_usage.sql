SELECT account_id, CAST(event_timestamp AS DATE) AS day, count(*) AS views,
       count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS duration_ms
FROM {stg_page_views_incremental}
GROUP BY 1, 2
