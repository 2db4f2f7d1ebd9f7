SELECT package_name, server_day, publication_date FROM enriched_tags
