SELECT subject_id, EndDate, COLUMNS('SleepHours') FROM daily_summary
