SELECT *, if(impression_7d > 0, install_7d / impression_7d, NULL) AS install_rate,
       if(install_7d > 0, uninstall_7d / install_7d, NULL) AS uninstall_rate
FROM (SELECT tagged_by, count(*) AS packages, count(DISTINCT server_day) AS active_days,
             count(*) FILTER (package_name IN (FROM delisted_names)) AS delisted,
             median(internal_rating::DOUBLE) AS median_rating, avg(internal_rating - play_rating) AS rating_gap,
             sum(impression_7d)::BIGINT AS impression_7d, sum(install_7d)::BIGINT AS install_7d,
             sum(uninstall_7d)::BIGINT AS uninstall_7d
      FROM measured_tags
      GROUP BY tagged_by)
