SELECT coalesce(max(_fivetran_synced), TIMESTAMP '1900-01-01') FROM {stg_accounts_full_build}
