SELECT * REPLACE (
    if(role = 'reader', NULL, amount) AS amount,
    if(role = 'reader', NULL, weighted_amount) AS weighted_amount
)
FROM {roles}, {revenue_mart_build}
