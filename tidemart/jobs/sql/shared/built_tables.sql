-- The five tables after a first build.
FROM (
    VALUES ('accounts', 'STAGING', (SELECT count(*) FROM {stg_accounts_full_build}), 0),
           ('opportunities', 'STAGING', (SELECT count(*) FROM {stg_opportunities_full_build}), 1),
           ('page_views', 'STAGING', (SELECT count(*) FROM {stg_page_views_full_build}), 0),
           ('revops_pipeline', 'MARTS_REVOPS', (SELECT count(*) FROM {revenue_mart_build}), 2),
           ('tag_demo', 'MARTS_REVOPS', 1, 1)
) built(table_name, layer, row_count, tagged_columns)
