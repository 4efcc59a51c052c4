WITH marks(table_name, watermark) AS (
         VALUES ('accounts', {account_watermark}),
                ('opportunities', {deal_watermark}),
                ('page_views', {view_watermark})
     ),
     stamps(table_name, stamp) AS (
         SELECT 'accounts', _fivetran_synced FROM account_syncs
         UNION ALL SELECT 'opportunities', _fivetran_synced FROM opportunity_syncs
         UNION ALL SELECT 'page_views', _loaded_at FROM raw_page_views
     )
SELECT marks.table_name, watermark, max(stamp) AS newest_source_stamp,
       count(*) FILTER (stamp > watermark) AS pending_rows,
       count(stamps.table_name) - count(stamp) AS unstamped_rows
FROM marks LEFT JOIN stamps ON marks.table_name = stamps.table_name
GROUP BY marks.table_name, watermark
