WITH last_snapshot AS (
    SELECT DISTINCT * FROM download_counts
    WHERE package_name IS NOT NULL AND server_day = (SELECT max(server_day) FROM download_counts)
)
SELECT package_name,
       CASE WHEN o.server_day IS NULL THEN 'added'
            WHEN n.server_day IS NULL AND package_name IN (FROM delisted_names) THEN 'delisted'
            WHEN n.server_day IS NULL THEN 'missing'
            WHEN o.downloads IS NULL OR n.downloads IS NULL THEN 'unreadable'
            WHEN n.downloads > o.downloads THEN 'up' ELSE 'down' END AS change_kind,
       o.downloads AS old_downloads, n.downloads AS new_downloads
FROM last_snapshot o FULL JOIN todays_snapshot n USING (package_name)
WHERE o.server_day IS NULL OR n.server_day IS NULL OR o.downloads IS DISTINCT FROM n.downloads
