WITH lines AS (FROM page_view_lines),
     stored AS {stg_page_views_full_build},
     log AS (
         FROM (FROM raw_page_views UNION ALL FROM {lines_as_log})
         WHERE _loaded_at > (SELECT coalesce(max(_loaded_at), TIMESTAMP '1900-01-01') FROM stored)
     ),
     batch AS {staged_views}
FROM {merged_views}
