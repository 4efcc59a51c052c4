-- One row per valid event of "log".
SELECT event_id, account_id, user_id, event_timestamp, page_name, session_id, module, browser,
       duration_ms, _source_file, _loaded_at, device
FROM (
    SELECT DISTINCT ON (event_id) *
    FROM {parsed_log}
    WHERE valid
    ORDER BY event_id, event_timestamp DESC, _loaded_at DESC, account_id DESC, user_id DESC,
             page_name DESC, session_id DESC, module DESC, browser DESC, duration_ms DESC,
             _source_file DESC, device DESC
)
