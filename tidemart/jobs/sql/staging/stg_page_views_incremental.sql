WITH stored AS {views_after_first_run},
     log AS (FROM raw_page_views WHERE _loaded_at > {view_watermark}),
     batch AS {staged_views}
FROM {merged_views}
