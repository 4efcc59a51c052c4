SELECT from_page, to_page, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM (
    SELECT page_name AS from_page, lead(page_name) OVER in_order AS to_page
    FROM {stg_page_views_full_build}
    WHERE session_id IS NOT NULL AND page_name IS NOT NULL
    WINDOW in_order AS (PARTITION BY account_id, session_id ORDER BY event_timestamp, event_id)
)
WHERE to_page IS NOT NULL
GROUP BY from_page, to_page
