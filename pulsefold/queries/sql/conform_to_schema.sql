SELECT subject_id, workout_activity_type, duration, distance_walking_running, elevation_ascended,
       start_date, end_date
FROM parsed_workouts
