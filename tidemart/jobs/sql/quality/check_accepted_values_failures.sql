SELECT stage_name, count(*) AS failing_rows, coalesce(sum(amount), 0) AS amount
FROM {stg_opportunities_full_build}
WHERE stage_name NOT IN ('PROSPECTING', 'QUALIFICATION', 'NEGOTIATION', 'CLOSED WON', 'CLOSED LOST')
GROUP BY stage_name
