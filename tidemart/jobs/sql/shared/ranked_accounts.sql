-- The cleaned rows of "source", ranked per account and per account and stamp.
SELECT account_id, account_name,
       upper(replace(trim(industry, ' '), 'ß', 'ss')) AS industry, billing_state,
       upper(replace(trim(customer_tier, ' '), 'ß', 'ss')) AS customer_tier,
       created_date, _fivetran_synced, place,
       place = min(place) OVER (PARTITION BY account_id, _fivetran_synced) AS wins_stamp
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY account_id
        ORDER BY _fivetran_synced DESC, account_name DESC, industry DESC, billing_state DESC,
                 customer_tier DESC, created_date DESC, arr DESC
    ) AS place
    FROM source
    WHERE account_id IS NOT NULL
)
