WITH source AS {all_account_rows},
     openings AS (
         SELECT *, [account_name, industry, billing_state, customer_tier] AS attributes
         FROM {ranked_accounts}
         WHERE wins_stamp AND _fivetran_synced IS NOT NULL
         QUALIFY attributes IS DISTINCT FROM
                 lag(attributes) OVER (PARTITION BY account_id ORDER BY _fivetran_synced)
     )
SELECT account_id, CAST(row_number() OVER in_order AS INTEGER) AS version_no,
       account_name, industry, billing_state, customer_tier,
       _fivetran_synced AS valid_from, lead(_fivetran_synced) OVER in_order AS valid_to
FROM openings
WINDOW in_order AS (PARTITION BY account_id ORDER BY _fivetran_synced)
