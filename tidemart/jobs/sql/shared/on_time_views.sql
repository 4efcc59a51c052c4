FROM {parsed_raw_log}
WHERE valid AND _loaded_at >= event_timestamp AND _loaded_at < event_timestamp + INTERVAL 24 HOUR
