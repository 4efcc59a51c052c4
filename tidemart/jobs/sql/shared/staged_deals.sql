-- One clean row per live deal of "source".
SELECT * EXCLUDE (is_deleted, place, wins_stamp)
FROM {ranked_deals}
WHERE place = 1 AND NOT is_deleted
