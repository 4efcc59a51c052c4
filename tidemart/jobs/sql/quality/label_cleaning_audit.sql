SELECT column_name, raw_value, upper(replace(trim(raw_value, ' '), 'ß', 'ss')) AS clean_value,
       count(*) AS row_count, count(*) OVER (PARTITION BY column_name, clean_value) AS spellings
FROM (
    SELECT 'industry' AS column_name, industry AS raw_value FROM raw_accounts
    UNION ALL SELECT 'customer_tier', customer_tier FROM raw_accounts
    UNION ALL SELECT 'stage_name', stage_name FROM raw_opportunities
)
WHERE raw_value IS NOT NULL
GROUP BY column_name, raw_value
