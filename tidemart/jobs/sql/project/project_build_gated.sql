WITH failures AS (
         SELECT run_name, table_name AS culprit
         FROM {check_report}, (VALUES ('as_landed'), ('keys_repaired')) runs(run_name)
         WHERE NOT passed AND NOT (run_name = 'keys_repaired' AND starts_with(table_name, 'raw_'))
     ),
     lineage(table_name, upstream) AS (
         VALUES ('accounts', ['raw_accounts']),
                ('opportunities', ['raw_opportunities']),
                ('revops_pipeline',
                 ['raw_accounts', 'raw_opportunities', 'accounts', 'opportunities'])
     ),
     runs AS (
         SELECT run_name, list(culprit) AS culprits
         FROM (VALUES ('as_landed'), ('keys_repaired')) runs(run_name)
         LEFT JOIN failures USING (run_name)
         GROUP BY run_name
     )
SELECT run_name, table_name,
       CASE WHEN list_has_any(culprits, upstream) THEN 'skipped'
            WHEN list_contains(culprits, table_name) THEN 'failed' ELSE 'ok' END AS status,
       if(status = 'skipped', NULL, row_count) AS row_count
FROM runs, ({built_tables} LEFT JOIN lineage USING (table_name))
