WITH merged AS {stg_page_views_incremental},
     rebuilt AS {stg_page_views_full_build},
     other_content AS (
         SELECT * EXCLUDE (_source_file, _loaded_at) FROM merged
         EXCEPT SELECT * EXCLUDE (_source_file, _loaded_at) FROM rebuilt
     )
SELECT event_id,
       if(event_id IN (SELECT event_id FROM other_content), 'content', 'metadata') AS drift,
       m.event_timestamp AS merged_timestamp, r.event_timestamp AS rebuilt_timestamp,
       m._loaded_at AS merged_loaded_at, r._loaded_at AS rebuilt_loaded_at
FROM (FROM merged EXCEPT FROM rebuilt) m JOIN rebuilt r USING (event_id)
