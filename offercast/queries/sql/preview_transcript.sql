SELECT * FROM keyed_events ORDER BY seq LIMIT 5
