SELECT date_trunc('hour', event_timestamp) AS hour_start, module,
       count(DISTINCT event_id) AS views, count(DISTINCT user_id) AS users,
       count(DISTINCT account_id) AS accounts
FROM {on_time_views}
GROUP BY 1, 2
