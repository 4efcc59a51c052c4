-- The mart of "staged" deals and "accounts", with stages trimmed harder and unknown ones at 0.40.
WITH deals AS (SELECT * REPLACE (trim(stage_name, ' ' || chr(9) || chr(160)) AS stage_name) FROM staged)
SELECT * REPLACE (
    if(pipeline_stage_bucket = 'Late Stage' AND stage_name IS DISTINCT FROM 'NEGOTIATION',
       CAST(round(CAST(amount AS DECIMAL(30, 2)) * 0.40, 2) AS DECIMAL(18, 2)),
       weighted_amount) AS weighted_amount
)
FROM {mart_rows}
