WITH stored AS {views_after_first_run},
     log AS (FROM raw_page_views WHERE _loaded_at > {view_watermark}),
     batch AS {staged_views}
SELECT event_id, action, if(action = 'update', differing, NULL) AS changed_columns,
       coalesce(is_older, false) AS moves_back
FROM {view_actions}
