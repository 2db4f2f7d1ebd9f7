SELECT date_trunc('week', date)::DATE AS cohort_week, day_offset,
       count(DISTINCT package_name) AS packages, count(DISTINCT app) AS active_packages,
       coalesce(sum(impression), 0)::BIGINT AS impressions, coalesce(sum(install), 0)::BIGINT AS installs,
       installs / packages AS installs_per_package
FROM (SELECT *, unnest(range(-7, 29))::INT AS day_offset FROM tags)
LEFT JOIN tracking ON app = package_name AND day = server_day + day_offset
WHERE server_day + day_offset <= 5374
GROUP BY cohort_week, day_offset
