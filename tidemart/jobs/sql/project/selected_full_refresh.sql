WITH deals AS {refreshed_deals}, accounts AS {stg_accounts_incremental}
FROM {mart_rows}
