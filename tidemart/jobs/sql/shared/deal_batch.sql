-- The newest sync of each deal above the watermark, deleted or not.
WITH source AS (FROM opportunity_syncs WHERE _fivetran_synced > {deal_watermark})
SELECT * EXCLUDE (place, wins_stamp) FROM {ranked_deals} WHERE place = 1
