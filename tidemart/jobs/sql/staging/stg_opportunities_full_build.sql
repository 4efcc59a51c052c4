WITH source AS (FROM raw_opportunities) FROM {staged_deals}
