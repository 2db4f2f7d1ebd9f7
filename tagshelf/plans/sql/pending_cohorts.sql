WITH silent_days AS (SELECT server_day FROM measured_tags GROUP BY ALL HAVING sum(impression_7d) = 0)
SELECT *
FROM (SELECT package_name, server_day, impression_7d,
             (SELECT min(server_day) FROM silent_days) AS range_start, 5367 AS range_end
      FROM measured_tags)
WHERE server_day BETWEEN range_start AND range_end
