SELECT * EXCLUDE (file_id) FROM network_events
