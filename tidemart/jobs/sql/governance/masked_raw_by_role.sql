SELECT role, 'raw_accounts' AS table_name, account_id AS record_id, 'arr' AS tag_value,
       CAST(if(role = 'admin', arr, NULL) AS DECIMAL(20, 4)) AS financial_value
FROM {roles}, raw_accounts
UNION ALL
SELECT role, 'raw_opportunities', opportunity_id, 'amount',
       CAST(if(role = 'reader', NULL, amount) AS DECIMAL(20, 4))
FROM {roles}, raw_opportunities
