WITH active AS (
    SELECT DISTINCT user_id, CAST(event_timestamp AS DATE) AS seen
    FROM {stg_page_views_full_build}
)
SELECT day, count(DISTINCT user_id) FILTER (seen = day) AS users_1d,
       count(DISTINCT user_id) FILTER (seen > day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d, users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT seen AS day FROM active) JOIN active ON seen BETWEEN day - 27 AND day
GROUP BY day
