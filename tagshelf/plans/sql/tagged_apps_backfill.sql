SELECT * EXCLUDE (app_id) FROM tags
