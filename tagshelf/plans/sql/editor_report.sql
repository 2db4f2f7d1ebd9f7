SELECT server_day, date, weekday, tagged_by,
       count(*) AS total_tags,
       count(*) FILTER (app_type = 'APPLICATION') AS apps_tagged,
       count(*) FILTER (app_type = 'GAME') AS games_tagged,
       count(*) FILTER (internal_rating < 7) AS rating_1to6,
       count(*) FILTER (internal_rating BETWEEN 7 AND 8) AS rating_7to8,
       count(*) FILTER (internal_rating >= 9) AS rating_9to10
FROM tags
GROUP BY ALL
