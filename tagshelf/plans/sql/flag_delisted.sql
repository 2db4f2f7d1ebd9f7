SELECT package_name, server_day, in_playstore FROM enriched_tags
