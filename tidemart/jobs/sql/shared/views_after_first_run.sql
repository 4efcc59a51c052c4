WITH log AS (FROM raw_page_views WHERE _loaded_at < TIMESTAMP '2025-06-01') FROM {staged_views}
