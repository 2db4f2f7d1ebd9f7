SELECT package_name, play_category,
       row_number() OVER (PARTITION BY play_category ORDER BY installs DESC, impressions DESC, package_name)::INT
           AS rank_no,
       installs, impressions, package_name IN (FROM queued_names) AS queued
FROM (SELECT package_name, play_category, sum(install)::BIGINT AS installs,
             coalesce(sum(impression), 0)::BIGINT AS impressions
      FROM listed_apps ANTI JOIN tags USING (package_name) JOIN tracking ON app = package_name
      WHERE day BETWEEN 5347 AND 5374
      GROUP BY ALL)
WHERE installs > 0
QUALIFY rank_no <= 20
