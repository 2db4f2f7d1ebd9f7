SELECT package_name, server_day, hot FROM enriched_tags
