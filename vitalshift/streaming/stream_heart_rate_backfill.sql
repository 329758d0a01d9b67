SELECT * FROM nearest_watch_readings
