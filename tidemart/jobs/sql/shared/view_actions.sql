-- The rows of "batch", each with what merging it into "stored" would do.
SELECT b.*,
       concat_ws(',',
           if(b.account_id <> s.account_id, 'account_id', NULL),
           if(b.user_id <> s.user_id, 'user_id', NULL),
           if(b.event_timestamp <> s.event_timestamp, 'event_timestamp', NULL),
           if(ifnull(b.page_name, 'NA') <> ifnull(s.page_name, 'NA'), 'page_name', NULL),
           if(ifnull(b.session_id, 'NA') <> ifnull(s.session_id, 'NA'), 'session_id', NULL),
           if(ifnull(b.module, 'NA') <> ifnull(s.module, 'NA'), 'module', NULL),
           if(ifnull(b.browser, 'NA') <> ifnull(s.browser, 'NA'), 'browser', NULL),
           if(ifnull(b.duration_ms, 0) <> ifnull(s.duration_ms, 0), 'duration_ms', NULL)
       ) AS differing,
       CASE WHEN s.event_id IS NULL THEN 'insert' WHEN differing = '' THEN 'unchanged'
            ELSE 'update' END AS action,
       b.event_timestamp < s.event_timestamp AS is_older
FROM batch b
LEFT JOIN stored s ON b.event_id = s.event_id
