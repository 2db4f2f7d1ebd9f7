WITH observations AS (
    SELECT package_name, app_type, d.server_day - t.server_day AS day_offset, downloads
    FROM tags t JOIN download_counts d USING (package_name)
    WHERE downloads IS NOT NULL
),
outcomes AS (
    SELECT app_type, bool_or(downloads > base) AS rose,
           coalesce(min(day_offset) FILTER (downloads > base), max(day_offset)) AS duration_days
    FROM observations
    JOIN (SELECT package_name, arg_max(downloads, day_offset) AS base
          FROM observations WHERE day_offset <= 0 GROUP BY ALL) USING (package_name)
    WHERE day_offset > 0
    GROUP BY package_name, app_type
)
SELECT *, product(1 - risen / at_risk) OVER (PARTITION BY app_type ORDER BY duration_days) AS survival
FROM (SELECT app_type, duration_days,
             sum(count(*)) OVER (PARTITION BY app_type ORDER BY duration_days DESC)::BIGINT AS at_risk,
             count(*) FILTER (rose) AS risen, count(*) FILTER (NOT rose) AS censored
      FROM outcomes
      GROUP BY app_type, duration_days)
