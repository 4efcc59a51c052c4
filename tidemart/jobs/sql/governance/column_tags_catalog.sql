SELECT 'opportunities' AS table_name, 'amount' AS column_name, 'PII_FINANCIAL' AS tag_name,
       'amount' AS tag_value, count(amount) AS protected_values
FROM {stg_opportunities_incremental}
UNION ALL
SELECT 'revops_pipeline', unnest(['amount', 'weighted_amount']), 'PII_FINANCIAL', 'amount',
       unnest([count(amount), count(weighted_amount)])
FROM {project_incremental_run}
UNION ALL
SELECT 'tag_demo', 'revenue_amount', 'PII_FINANCIAL', 'arr', 1
