WITH source AS (SELECT * REPLACE (CAST(NULL AS DECIMAL(18, 4)) AS amount) FROM raw_opportunities),
     deals AS {staged_deals},
     accounts AS {stg_accounts_full_build}
FROM {mart_rows}
