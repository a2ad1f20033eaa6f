SELECT subject_id, end_date, RunningMiles, RunningMetersAscended FROM daily_workout_metrics
