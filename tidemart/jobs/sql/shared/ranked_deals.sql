-- The cleaned rows of "source", ranked per deal and per deal and stamp.
SELECT * REPLACE (
           upper(replace(trim(stage_name, ' '), 'ß', 'ss')) AS stage_name,
           CAST(round(amount, 2) AS DECIMAL(18, 2)) AS amount
       ),
       place = min(place) OVER (PARTITION BY opportunity_id, _fivetran_synced) AS wins_stamp
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY opportunity_id
        ORDER BY _fivetran_synced DESC, account_id DESC, owner_id DESC, stage_name DESC,
                 amount DESC, close_date DESC, created_date DESC, last_modified_date DESC,
                 is_deleted DESC, json_extract_string(to_json(source), '$.lead_source') DESC
    ) AS place
    FROM source
    WHERE opportunity_id IS NOT NULL
)
