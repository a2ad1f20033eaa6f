SELECT * FROM sleep_sessions
