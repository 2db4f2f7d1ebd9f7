SELECT t.* REPLACE (if(day_1000 = 0 AND downloads = 1000, server_day, day_1000) AS day_1000)
FROM registered_trends t LEFT JOIN todays_snapshot USING (package_name)
