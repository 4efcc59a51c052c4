WITH stored AS {views_after_first_run},
     batch AS (
         WITH log AS (FROM raw_page_views WHERE _loaded_at > {view_watermark})
         FROM {staged_views_with_device}
     ),
     written AS (FROM {view_actions} WHERE action <> 'unchanged'),
     rebuilt AS (WITH log AS (FROM raw_page_views) FROM {staged_views_with_device})
SELECT event_id, written.device AS device_after_merge, rebuilt.device AS device_after_refresh
FROM rebuilt LEFT JOIN written USING (event_id)
