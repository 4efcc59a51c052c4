WITH active AS (
         SELECT user_id, CAST(date_trunc('week', event_timestamp) AS DATE) AS week
         FROM {stg_page_views_full_build}
     ),
     cohorts AS (
         SELECT user_id, min(week) AS cohort_week,
                count(*) OVER (PARTITION BY min(week)) AS cohort_users
         FROM active GROUP BY user_id
     )
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_no,
       count(DISTINCT user_id) AS active_users, cohort_users,
       active_users / cohort_users AS retention
FROM active JOIN cohorts USING (user_id)
GROUP BY cohort_week, week_no, cohort_users
