SELECT package_name,
       coalesce(min(first_day) FILTER (tier = 500), 0) AS day_500,
       coalesce(min(first_day) FILTER (tier = 1000), 0) AS day_1000,
       coalesce(min(first_day) FILTER (tier = 5000), 0) AS day_5000,
       coalesce(min(first_day) FILTER (tier = 10000), 0) AS day_10000,
       coalesce(min(first_day) FILTER (tier = 50000), 0) AS day_50000,
       coalesce(min(first_day) FILTER (tier = 100000), 0) AS day_100000,
       coalesce(min(first_day) FILTER (tier = 500000), 0) AS day_500000,
       coalesce(min(first_day) FILTER (tier = 1000000), 0) AS day_1000000,
       coalesce(min(first_day) FILTER (tier = 5000000), 0) AS day_5000000,
       coalesce(min(first_day) FILTER (tier = 10000000), 0) AS day_10000000
FROM (SELECT package_name FROM registered_trends) LEFT JOIN refreshed_stamps USING (package_name)
GROUP BY ALL
