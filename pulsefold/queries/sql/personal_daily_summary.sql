SELECT * EXCLUDE (personal) FROM daily_tables WHERE personal
