WITH deals AS {stg_opportunities_incremental}, accounts AS {stg_accounts_incremental}
FROM {mart_rows}
