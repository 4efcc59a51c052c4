SELECT if(b.opportunity_id IS NULL, a.owner_id, b.owner_id) AS owner_id,
       CASE WHEN a.opportunity_id IS NULL THEN 'added'
            WHEN b.opportunity_id IS NULL THEN 'removed'
            WHEN nullif(b.stage_name, a.stage_name) = 'CLOSED WON' THEN 'won'
            WHEN nullif(b.stage_name, a.stage_name) = 'CLOSED LOST' THEN 'lost'
            WHEN a.stage_name IS DISTINCT FROM b.stage_name THEN 'stage_changed'
            WHEN a.amount IS DISTINCT FROM b.amount THEN 'amount_changed'
            WHEN a.close_date IS DISTINCT FROM b.close_date THEN 'date_changed'
            ELSE 'unchanged' END AS movement,
       count(*) AS deals,
       coalesce(sum(a.weighted_amount), 0) AS weighted_before,
       coalesce(sum(b.weighted_amount), 0) AS weighted_after,
       weighted_after - weighted_before AS weighted_change
FROM {revenue_mart_build} a FULL JOIN {project_full_refresh} b USING (opportunity_id)
GROUP BY 1, 2
