SELECT package_name, server_day, impression_7d, detail_7d, market_7d, install_7d, uninstall_7d
FROM measured_tags
