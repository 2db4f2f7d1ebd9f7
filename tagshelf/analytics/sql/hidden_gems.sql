SELECT package_name, play_category,
       row_number() OVER (PARTITION BY play_category ORDER BY kept_rate DESC, impression_7d DESC, package_name)::INT
           AS rank_no,
       min_downloads, impression_7d, kept_installs, kept_rate
FROM (SELECT *, install_7d - uninstall_7d AS kept_installs, kept_installs / impression_7d AS kept_rate
      FROM measured_tags JOIN first_releases USING (package_name) SEMI JOIN listed_apps USING (package_name)
      WHERE min_downloads < 1000 AND date - publication_date > 14 AND impression_7d >= 100)
QUALIFY rank_no <= 10
