SELECT * FROM registered_trends
