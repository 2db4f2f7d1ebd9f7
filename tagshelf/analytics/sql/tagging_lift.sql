SELECT package_name, server_day,
       coalesce(sum(impression) FILTER (server_day - day BETWEEN 1 AND 7), 0)::BIGINT AS impression_before,
       coalesce(sum(impression) FILTER (day - server_day BETWEEN 1 AND 7), 0)::BIGINT AS impression_after,
       coalesce(sum(install) FILTER (server_day - day BETWEEN 1 AND 7), 0)::BIGINT AS install_before,
       coalesce(sum(install) FILTER (day - server_day BETWEEN 1 AND 7), 0)::BIGINT AS install_after,
       if(impression_before > 0, impression_after / impression_before, NULL) AS impression_lift,
       if(install_before > 0, install_after / install_before, NULL) AS install_lift
FROM tags LEFT JOIN tracking ON app = package_name
WHERE server_day <= 5366
GROUP BY package_name, server_day
