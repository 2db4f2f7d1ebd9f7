SELECT package_name, server_day, day AS tracking_day,
       sum(impression)::BIGINT AS impressions, sum(detail)::BIGINT AS details, sum(market)::BIGINT AS markets,
       sum(install)::BIGINT AS installs, sum(samedayuninstall)::BIGINT AS uninstalls
FROM tags JOIN tracking ON app = package_name
WHERE server_day <= 5366 AND day - server_day BETWEEN 1 AND 7
GROUP BY ALL
