SELECT *, CAST(rank() OVER (PARTITION BY quarter_start ORDER BY won_amount DESC) AS INTEGER)
       AS position
FROM (
    SELECT CAST(date_trunc('quarter', close_date) AS DATE) AS quarter_start, owner_id,
           count(*) AS won_deals, coalesce(sum(amount), 0) AS won_amount
    FROM {revenue_mart_build}
    WHERE stage_name = 'CLOSED WON' AND owner_id IS NOT NULL AND close_date IS NOT NULL
    GROUP BY 1, 2
)
QUALIFY position <= 10
