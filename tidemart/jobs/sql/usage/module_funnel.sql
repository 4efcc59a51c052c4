WITH steps AS (
         SELECT module, [account_id, session_id] AS visit, page_name, event_timestamp AS seen
         FROM {stg_page_views_full_build}
         WHERE session_id IS NOT NULL AND module IS NOT NULL
     ),
     details AS (FROM steps WHERE page_name = module || '/detail'),
     edits AS (
         FROM steps s
         SEMI JOIN details d ON s.module = d.module AND s.visit = d.visit AND s.seen > d.seen
         WHERE s.page_name = s.module || '/edit'
     ),
     submits AS (
         FROM steps s
         SEMI JOIN edits e ON s.module = e.module AND s.visit = e.visit AND s.seen > e.seen
         WHERE s.page_name = s.module || '/submit'
     )
SELECT module, count(DISTINCT visit) AS sessions,
       (SELECT count(DISTINCT visit) FROM details WHERE module = steps.module) AS viewed,
       (SELECT count(DISTINCT visit) FROM edits WHERE module = steps.module) AS edited,
       (SELECT count(DISTINCT visit) FROM submits WHERE module = steps.module) AS submitted
FROM steps
GROUP BY module
