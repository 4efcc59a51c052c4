WITH earlier AS {revenue_mart_build}, later AS {project_full_refresh}
SELECT if(opportunity_id IN (SELECT opportunity_id FROM earlier), 'update', 'insert') AS change, *
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT 'delete', * FROM earlier ANTI JOIN later USING (opportunity_id)
