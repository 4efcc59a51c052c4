SELECT CAST(date_trunc('month', event_timestamp) AS DATE) AS month,
       version_no IS NOT NULL AS account_known, customer_tier, count(*) AS views,
       count(DISTINCT v.account_id) AS accounts, count(DISTINCT user_id) AS users
FROM {stg_page_views_full_build} v
LEFT JOIN {account_history} h
    ON v.account_id = h.account_id AND valid_from <= event_timestamp
   AND event_timestamp < coalesce(valid_to, TIMESTAMP 'infinity')
GROUP BY 1, 2, 3
