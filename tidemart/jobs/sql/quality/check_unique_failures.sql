SELECT 'raw_accounts' AS table_name, account_id AS key_value, count(*) AS row_count,
       count(DISTINCT whole_row) AS distinct_rows
FROM raw_accounts whole_row
GROUP BY account_id HAVING count(account_id) > 1
UNION ALL
SELECT 'raw_opportunities', opportunity_id, count(*), count(DISTINCT whole_row)
FROM raw_opportunities whole_row
GROUP BY opportunity_id HAVING count(opportunity_id) > 1
