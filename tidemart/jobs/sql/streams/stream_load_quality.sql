SELECT CAST(_loaded_at AS DATE) AS load_day, count(*) AS row_count,
       count(*) FILTER (NOT valid) AS invalid_rows,
       count(*) FILTER (body IS NULL) AS bad_payload_rows,
       invalid_rows / row_count AS invalid_share, invalid_rows * 20 > row_count AS alert
FROM {parsed_raw_log}
GROUP BY load_day
