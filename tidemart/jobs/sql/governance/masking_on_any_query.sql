SELECT role, billing_state, count(*) AS deals, count(*) FILTER (amount >= 100000) AS large_deals,
       sum(amount) AS amount, count(DISTINCT payer) AS paying_accounts, max(arr) AS greatest_arr
FROM {masked_mart_by_role}
LEFT JOIN (SELECT account_id AS payer, max(arr) AS arr FROM raw_accounts GROUP BY ALL)
    ON account_id = payer AND arr > 0 AND role = 'admin'
GROUP BY role, billing_state
