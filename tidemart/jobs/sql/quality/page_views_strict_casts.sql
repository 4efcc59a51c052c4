SELECT event_id, _filename, _loaded_at, duration_text AS raw_value,
       if(duration_is_number, 'out_of_range', 'not_a_number') AS problem
FROM {parsed_raw_log}
WHERE valid AND duration_text IS NOT NULL AND duration_ms IS NULL
