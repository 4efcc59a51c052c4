WITH lines AS (FROM page_view_lines), log AS {lines_as_log} FROM {staged_views}
