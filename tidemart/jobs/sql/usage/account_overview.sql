WITH deal_totals AS (
         SELECT account_id,
                count(*) FILTER (stage_name = 'CLOSED WON') AS won_count,
                sum(amount) FILTER (stage_name = 'CLOSED WON') AS won_sum,
                count(*) FILTER (pipeline_stage_bucket <> 'Closed') AS open_count,
                sum(weighted_amount) FILTER (pipeline_stage_bucket <> 'Closed') AS open_sum
         FROM {revenue_mart_build} GROUP BY account_id
     ),
     view_totals AS (
         SELECT account_id, count(*) AS view_count, count(DISTINCT user_id) AS user_count,
                max(event_timestamp) AS last_seen
         FROM {stg_page_views_full_build} GROUP BY account_id
     )
SELECT account_id, account_name, customer_tier,
       coalesce(won_count, 0) AS won_deals, coalesce(won_sum, 0) AS won_amount,
       coalesce(open_count, 0) AS open_deals, coalesce(open_sum, 0) AS open_weighted_amount,
       coalesce(view_count, 0) AS views, coalesce(user_count, 0) AS users, last_seen,
       won_deals > 0 AND (last_seen >= TIMESTAMP '2025-06-01') IS NOT TRUE AS gone_quiet
FROM {stg_accounts_full_build}
LEFT JOIN deal_totals USING (account_id)
LEFT JOIN view_totals USING (account_id)
