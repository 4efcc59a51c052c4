WITH stored AS {views_after_first_run},
     log AS (FROM raw_page_views WHERE _loaded_at >= TIMESTAMP '2025-06-01'),
     batch AS {staged_views}
FROM {merged_views}
