SELECT package_name, server_day, impression_7d, detail_7d, market_7d, install_7d, uninstall_7d
FROM measured_tags
WHERE server_day <= 5366
  AND EXISTS (SELECT 1 FROM tracking WHERE app = package_name AND day - server_day BETWEEN 1 AND 7)
