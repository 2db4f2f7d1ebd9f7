WITH daily AS (
    SELECT tagged_by, server_day, count(package_name) AS packages
    FROM (SELECT tagged_by, unnest(range(min(server_day), 5375))::INT AS server_day FROM tags GROUP BY tagged_by)
    LEFT JOIN tags USING (tagged_by, server_day)
    GROUP BY ALL
)
SELECT tagged_by, server_day, packages,
       sum(packages) OVER (PARTITION BY tagged_by ORDER BY server_day RANGE 6 PRECEDING)::BIGINT AS packages_7d,
       sum(packages) OVER (PARTITION BY tagged_by ORDER BY server_day RANGE 27 PRECEDING)::BIGINT AS packages_28d,
       count(*) FILTER (packages > 0) OVER (PARTITION BY tagged_by, breaks ORDER BY server_day)::INT AS streak_days
FROM (SELECT *, count(*) FILTER (packages = 0) OVER (PARTITION BY tagged_by ORDER BY server_day) AS breaks FROM daily)
