SELECT event_id, account_id, event_timestamp, payload, _filename, _loaded_at,
       CASE WHEN event_id IS NULL THEN 'no_event_id'
            WHEN account_id IS NULL THEN 'no_account_id'
            WHEN event_timestamp IS NULL THEN 'no_timestamp'
            WHEN body IS NULL THEN 'bad_payload'
            WHEN NOT json_exists(body, '$.user_id') THEN 'user_id_absent'
            ELSE 'user_id_json_null' END AS reason
FROM {parsed_raw_log}
WHERE NOT valid
