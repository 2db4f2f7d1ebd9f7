SELECT * FROM segment_days WHERE tag_segment = 'Editor'
