SELECT account_id, session_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS views, count(DISTINCT user_id) AS users, count(DISTINCT page_name) AS pages,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS duration_ms,
       first(page_name ORDER BY event_timestamp, event_id) AS entry_page,
       last(page_name ORDER BY event_timestamp, event_id) AS exit_page
FROM {stg_page_views_full_build}
WHERE session_id IS NOT NULL
GROUP BY account_id, session_id
