WITH grid AS (
    SELECT unnest(['APPLICATION', 'GAME']) AS app_type, range::INT AS threshold FROM range(1, 21)
),
would_be_tagged AS (
    SELECT app_type, threshold, packagename, link_day
    FROM day_work JOIN taggable_apps USING (packagename)
    JOIN grid ON app_type = apptype AND number_of_tags >= threshold
    QUALIFY row_number() OVER (PARTITION BY packagename, threshold ORDER BY link_day, id) = 1
)
SELECT app_type, threshold,
       count(DISTINCT packagename) AS packages,
       count(DISTINCT packagename) FILTER (link_day <= 5366) AS measured_packages,
       coalesce(sum(impression) FILTER (link_day <= 5366), 0)::BIGINT AS impression_7d,
       coalesce(sum(install) FILTER (link_day <= 5366), 0)::BIGINT AS install_7d
FROM grid
LEFT JOIN would_be_tagged USING (app_type, threshold)
LEFT JOIN tracking ON app = packagename AND day > link_day AND day <= link_day + 7
GROUP BY ALL
