SELECT * FROM todays_snapshot
