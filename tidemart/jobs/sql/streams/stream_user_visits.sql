WITH views AS (SELECT DISTINCT account_id, user_id, event_id, event_timestamp FROM {on_time_views}),
     marked AS (
         SELECT *, event_timestamp > lag(event_timestamp) OVER in_order + INTERVAL 30 MINUTE
                AS after_pause
         FROM views WINDOW in_order AS (PARTITION BY account_id, user_id ORDER BY event_timestamp)
     ),
     numbered AS (
         SELECT *, count(*) FILTER (after_pause)
                   OVER (PARTITION BY account_id, user_id ORDER BY event_timestamp) AS visit
         FROM marked
     )
SELECT account_id, user_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS views
FROM numbered
GROUP BY account_id, user_id, visit
