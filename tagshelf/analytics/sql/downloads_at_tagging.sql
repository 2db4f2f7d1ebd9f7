SELECT t.package_name, t.server_day, min_downloads, d.server_day AS snapshot_day, downloads AS downloads_then,
       coalesce(downloads < 1000 AND min_downloads >= 1000, false) AS outgrew_hidden
FROM tags t
ASOF LEFT JOIN (SELECT DISTINCT * FROM download_counts WHERE downloads IS NOT NULL) d
    ON d.package_name = t.package_name AND d.server_day <= t.server_day
