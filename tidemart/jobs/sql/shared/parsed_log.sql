-- Every row of "log" with its payload fields and whether it is valid.
SELECT *,
       json_extract_string(body, '$.user_id') AS user_id,
       json_extract_string(body, '$.page_name') AS page_name,
       json_extract_string(body, '$.session_id') AS session_id,
       json_extract_string(body, '$.properties.module') AS module,
       json_extract_string(body, '$.properties.browser') AS browser,
       json_extract_string(body, '$.properties.device') AS device,
       json_extract_string(body, '$.properties.duration_ms') AS duration_text,
       json_type(body, '$.properties.duration_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           OR regexp_full_match(duration_text, '-?[0-9]+(\.[0-9]+)?') AS duration_is_number,
       if(duration_is_number,
          TRY_CAST(round(TRY_CAST(duration_text AS DECIMAL(38, 18))) AS INTEGER),
          NULL) AS duration_ms,
       _filename AS _source_file,
       event_id IS NOT NULL AND account_id IS NOT NULL AND event_timestamp IS NOT NULL
           AND user_id IS NOT NULL AS valid
FROM (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END
           AS body
    FROM log
)
