WITH deals AS {refreshed_deals}, source AS {all_account_rows}, accounts AS {staged_accounts}
FROM {mart_rows}
