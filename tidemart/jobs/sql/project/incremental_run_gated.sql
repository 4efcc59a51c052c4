WITH runs(run_no, run_name) AS (VALUES (1, 'as_landed'), (2, 'deals_repaired'), (3, 'all_repaired')),
merged_accounts AS {stg_accounts_incremental},
merged_deals AS {stg_opportunities_incremental},
syncs AS (
    SELECT *, id IS NOT NULL
              AND row_number() OVER (PARTITION BY feed, id ORDER BY stamp DESC) = 1 AS survives
    FROM (
        SELECT 'accounts' AS feed, account_id AS id, _fivetran_synced AS stamp FROM account_syncs
        UNION ALL
        SELECT 'opportunities', opportunity_id, _fivetran_synced FROM opportunity_syncs
    )
),
states AS (
    SELECT 'accounts' AS table_name, 3 AS repaired_in, {account_watermark} AS old_mark,
           (SELECT count(*) FROM {stg_accounts_full_build}) AS old_size,
           max(_fivetran_synced) AS new_mark, count(*) AS new_size
    FROM merged_accounts
    UNION ALL
    SELECT 'opportunities', 2, {deal_watermark},
           (SELECT count(*) FROM {stg_opportunities_full_build}), max(_fivetran_synced), count(*)
    FROM merged_deals
),
-- A feed is merged at once if its keys are clean, and else by the run that repairs it.
merges AS (
    SELECT states.*, if(count(feed) = count(DISTINCT id), 1, any_value(repaired_in)) AS merged_in
    FROM states LEFT JOIN syncs ON feed = table_name AND stamp > old_mark
    GROUP BY ALL
),
pending AS (
    SELECT runs.*, merges.*, feed, id, count(id) OVER (PARTITION BY run_no, feed, id) AS copies
    FROM runs CROSS JOIN merges
    LEFT JOIN syncs ON feed = table_name AND (survives OR run_no < repaired_in)
        AND stamp > if(run_no > merged_in, greatest(new_mark, old_mark), old_mark)
),
faults AS (
    SELECT bool_or(stage_name NOT IN (
               'PROSPECTING', 'QUALIFICATION', 'NEGOTIATION', 'CLOSED WON', 'CLOSED LOST'
           )) AS unknown_stage,
           bool_or(d.account_id IS NOT NULL AND a.account_id IS NULL) AS unknown_account
    FROM merged_deals d LEFT JOIN merged_accounts a ON d.account_id = a.account_id
),
staged AS (
    SELECT run_no, run_name, table_name, count(feed) AS pending_rows,
           count(feed) - count(id) AS null_key_rows,
           count(*) FILTER (copies > 1) AS repeated_key_rows,
           CASE WHEN run_no < merged_in THEN 'skipped'
                WHEN table_name = 'opportunities'
                     AND (unknown_stage OR unknown_account AND run_no >= accounts_in) THEN 'failed'
                ELSE 'ok' END AS status,
           if(run_no < merged_in, old_size, new_size) AS row_count
    FROM pending, faults,
         (SELECT merged_in AS accounts_in FROM merges WHERE table_name = 'accounts')
    GROUP BY ALL
)
SELECT * EXCLUDE (run_no) FROM staged
UNION ALL BY NAME
SELECT run_name, 'revops_pipeline' AS table_name, if(built, 'ok', 'skipped') AS status,
       if(bool_or(built) OVER (ORDER BY run_no), new_size, old_size) AS row_count
FROM (SELECT run_no, run_name, bool_and(status = 'ok') AS built FROM staged GROUP BY ALL), states
WHERE states.table_name = 'opportunities'
UNION ALL BY NAME
SELECT run_name, others.*, 'ok' AS status
FROM runs, (
    SELECT 'page_views' AS table_name, count(*) AS row_count FROM {stg_page_views_incremental}
    UNION ALL
    SELECT 'tag_demo', 1
) others
