WITH measured AS (FROM measured_tags WHERE server_day <= 5366),
overall AS (
    SELECT sum(install_7d) / sum(impression_7d) FROM measured HAVING sum(install_7d) > 0 AND sum(impression_7d) > 0
)
SELECT *, if(impression_7d > 0, install_7d / impression_7d, NULL) AS install_rate,
       install_rate / (FROM overall) AS relative_rate
FROM (SELECT node_id, count(*) AS packages, sum(impression_7d)::BIGINT AS impression_7d,
             sum(install_7d)::BIGINT AS install_7d, median(install_7d) AS median_installs
      FROM measured JOIN tag_sets USING (package_name)
      GROUP BY node_id)
