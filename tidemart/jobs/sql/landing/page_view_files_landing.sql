WITH lines AS (
    FROM page_view_lines ANTI JOIN raw_page_views ON file_name = _filename
    QUALIFY arrived_at = min(arrived_at) OVER (PARTITION BY file_name)
)
FROM {lines_as_log}
