SELECT grouping(app_type, play_category, min_downloads)::INT AS rolled_up, app_type, play_category, min_downloads,
       count(*) AS packages, count(*) FILTER (is_tagged) AS tagged, count(*) FILTER (only_automatic) AS automatic_only,
       tagged / packages AS coverage
FROM (SELECT *, package_name IN (SELECT package_name FROM tags) AS is_tagged,
             EXISTS (FROM dated_links WHERE target_id = id AND automatic)
                 AND NOT EXISTS (FROM human_links WHERE target_id = id) AS only_automatic
      FROM listed_apps)
GROUP BY CUBE (app_type, play_category, min_downloads)
HAVING count(*) > 0
