SELECT package_name, server_day, pie, in_playstore, hot, publication_date FROM enriched_tags
