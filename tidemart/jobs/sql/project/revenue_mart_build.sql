WITH deals AS {stg_opportunities_full_build}, accounts AS {stg_accounts_full_build}
FROM {mart_rows}
