WITH accounts AS {stg_accounts_full_build},
     deals AS {stg_opportunities_full_build},
     mart AS {mart_rows},
     keyed(table_name, column_name) AS (
         VALUES ('raw_accounts', 'account_id'), ('accounts', 'account_id'),
                ('raw_opportunities', 'opportunity_id'), ('opportunities', 'opportunity_id'),
                ('revops_pipeline', 'opportunity_id'), ('page_views', 'event_id')
     ),
     ids(table_name, id) AS (
         SELECT 'raw_accounts', account_id FROM raw_accounts
         UNION ALL SELECT 'accounts', account_id FROM accounts
         UNION ALL SELECT 'raw_opportunities', opportunity_id FROM raw_opportunities
         UNION ALL SELECT 'opportunities', opportunity_id FROM deals
         UNION ALL SELECT 'revops_pipeline', opportunity_id FROM mart
         UNION ALL SELECT 'page_views', event_id FROM {stg_page_views_full_build}
     ),
     counted AS (
         FROM keyed
         LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, id) AS n FROM ids)
         USING (table_name)
     ),
     results(table_name, check_name, column_name, failing_rows, failing_values) AS (
         SELECT table_name, 'not_null', column_name, count(n) - count(id), 0
         FROM counted GROUP BY table_name, column_name
         UNION ALL
         SELECT table_name, 'unique', column_name,
                count(id) FILTER (n > 1), count(DISTINCT id) FILTER (n > 1)
         FROM counted GROUP BY table_name, column_name
         UNION ALL
         SELECT 'opportunities', 'relationships', 'account_id',
                count(account_id), count(DISTINCT account_id)
         FROM deals ANTI JOIN accounts USING (account_id)
         UNION ALL
         SELECT 'opportunities', 'accepted_values', 'stage_name',
                CAST(coalesce(sum(failing_rows), 0) AS BIGINT), count(*)
         FROM {check_accepted_values_failures}
         UNION ALL
         SELECT 'revops_pipeline', 'accepted_values', 'pipeline_stage_bucket',
                count(*), count(DISTINCT pipeline_stage_bucket)
         FROM mart WHERE pipeline_stage_bucket NOT IN ('Early Stage', 'Late Stage', 'Closed')
     )
SELECT *, failing_rows = 0 AS passed FROM results
