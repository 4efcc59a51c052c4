SELECT CAST(_loaded_at AS DATE) AS load_day, count(*) AS row_count,
       count(*) FILTER (event_timestamp IS NULL) AS untimed_rows,
       count(*) FILTER (micros < 0) AS future_rows,
       count(*) FILTER (micros >= 0 AND whole_days = 0) AS on_time_rows,
       count(*) FILTER (whole_days BETWEEN 1 AND 6) AS late_rows,
       count(*) FILTER (whole_days >= 7) AS very_late_rows,
       count(DISTINCT CAST(event_timestamp AS DATE)) AS event_days,
       min(event_timestamp) AS oldest_event
FROM (
    SELECT *, epoch_us(_loaded_at) - epoch_us(event_timestamp) AS micros,
           micros // 86400000000 AS whole_days
    FROM raw_page_views
)
GROUP BY load_day
