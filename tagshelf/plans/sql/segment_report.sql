SELECT * FROM segment_days
