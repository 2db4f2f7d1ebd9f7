WITH silent_days AS (SELECT server_day FROM measured_tags GROUP BY ALL HAVING sum(impression_7d) = 0)
SELECT min(server_day) AS range_start, 5367 AS range_end, count(*) AS packages
FROM tags
WHERE server_day BETWEEN (SELECT min(server_day) FROM silent_days) AND 5367
HAVING count(*) > 0
