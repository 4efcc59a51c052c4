WITH source AS {all_deal_rows},
     openings AS (
         FROM {ranked_deals}
         WHERE wins_stamp AND _fivetran_synced IS NOT NULL AND NOT is_deleted
           AND stage_name IS NOT NULL
         QUALIFY stage_name IS DISTINCT FROM
                 lag(stage_name) OVER (PARTITION BY opportunity_id ORDER BY _fivetran_synced)
     )
SELECT opportunity_id, CAST(row_number() OVER in_order AS INTEGER) AS spell_no, stage_name,
       _fivetran_synced AS entered_at, lead(_fivetran_synced) OVER in_order AS left_at,
       lead(stage_name) OVER in_order AS next_stage,
       CAST(CAST(left_at AS DATE) - CAST(entered_at AS DATE) AS INTEGER) AS days_in_stage
FROM openings
WINDOW in_order AS (PARTITION BY opportunity_id ORDER BY _fivetran_synced)
