WITH objects AS (
    SELECT 'top' AS level, CAST(body AS JSON) AS content, _loaded_at FROM {parsed_raw_log}
    UNION ALL
    SELECT 'properties', json_extract(body, '$.properties'), _loaded_at FROM {parsed_raw_log}
)
SELECT level, member.key AS field_name,
       CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_type,
       count(*) AS row_count, min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
FROM (FROM objects WHERE json_type(content) = 'OBJECT'), json_each(content) member
GROUP BY ALL
