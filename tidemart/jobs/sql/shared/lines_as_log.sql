-- The log rows that "lines" turn into.
SELECT if(json_type(body, '$.event_id') = 'VARCHAR', json_extract_string(body, '$.event_id'), NULL)
           AS event_id,
       if(json_type(body, '$.account_id') = 'VARCHAR',
          json_extract_string(body, '$.account_id'), NULL) AS account_id,
       TRY_CAST(regexp_extract(
           json_extract_string(body, '$.event_timestamp'),
           '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)Z?$', 1
       ) AS TIMESTAMP) AS event_timestamp,
       payload, file_name AS _filename, arrived_at AS _loaded_at
FROM (
    SELECT *, regexp_replace(line, '[\r\n]', ' ', 'g') AS payload,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END
               AS body
    FROM lines
)
WHERE trim(payload, ' ') <> ''
