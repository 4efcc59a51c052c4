-- "stored" after merging "batch" into it.
WITH changes AS (
    SELECT * EXCLUDE (differing, action, is_older) FROM {view_actions} WHERE action <> 'unchanged'
)
FROM changes UNION ALL FROM stored ANTI JOIN changes USING (event_id)
