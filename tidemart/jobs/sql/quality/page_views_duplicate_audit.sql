SELECT event_id, count(*) AS copies, count(DISTINCT _filename) AS files,
       count(DISTINCT _loaded_at) AS loads,
       count(DISTINCT (account_id, user_id, event_timestamp, page_name, session_id, module,
                       browser, duration_ms)) AS versions,
       min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
FROM {parsed_raw_log}
WHERE valid
GROUP BY event_id HAVING count(*) > 1
