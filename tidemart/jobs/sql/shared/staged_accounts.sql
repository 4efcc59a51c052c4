-- One clean row per account of "source".
SELECT * EXCLUDE (place, wins_stamp) FROM {ranked_accounts} WHERE place = 1
