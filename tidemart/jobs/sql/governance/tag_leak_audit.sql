WITH earlier AS {revenue_mart_build},
     later AS (
         WITH deals AS (
                  WITH source AS (SELECT * REPLACE (amount + NULL AS amount) FROM raw_opportunities)
                  FROM {staged_deals}
              ),
              accounts AS {stg_accounts_full_build}
         FROM {mart_rows}
     )
SELECT column_name, differing_rows AS dependent_rows, column_name LIKE '%amount' AS tagged,
       dependent_rows > 0 AND NOT tagged AS leaks
FROM {column_differences}
