SELECT subject_id, workout_activity_type, duration, duration_unit,
       distance_walking_running, distance_walking_running_unit,
       elevation_ascended, elevation_ascended_unit,
       start_datetime, end_datetime, start_date, end_date
FROM parsed_workouts
