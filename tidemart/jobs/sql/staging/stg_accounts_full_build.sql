WITH source AS (FROM raw_accounts) FROM {staged_accounts}
