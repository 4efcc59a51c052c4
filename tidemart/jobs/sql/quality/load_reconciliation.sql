WITH loads AS (
         SELECT _filename, _loaded_at, count(*) AS raw_rows,
                count(*) FILTER (NOT valid) AS invalid_rows
         FROM {parsed_raw_log} GROUP BY ALL
     ),
     kept AS (
         SELECT _source_file, _loaded_at AS kept_at, count(*) AS n
         FROM {stg_page_views_full_build} GROUP BY ALL
     )
SELECT loads.*, raw_rows - invalid_rows - coalesce(n, 0) AS superseded_rows,
       coalesce(n, 0) AS kept_rows,
       _filename IS NOT NULL AND _loaded_at > min(_loaded_at) OVER (PARTITION BY _filename)
           AS is_reload
FROM loads LEFT JOIN kept ON _filename IS NOT DISTINCT FROM _source_file AND _loaded_at = kept_at
