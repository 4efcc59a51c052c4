FROM raw_accounts UNION ALL FROM account_syncs
