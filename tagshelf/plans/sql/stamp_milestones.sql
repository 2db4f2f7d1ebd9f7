SELECT * FROM registered_trends SEMI JOIN tracked_names USING (package_name)
