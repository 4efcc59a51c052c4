WITH log AS (FROM raw_page_views) FROM {parsed_log}
